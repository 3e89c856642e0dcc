"""gridfleet: Spark jobs for an elastic puzzle-solving service's data.

Three families of DataFrame operators and the jobs built from them:

* fleet telemetry - CPU peaks, windowed utilisation, the scaling vote, worker
  load and ranking, health probes and retries, balancer logs and backlog alerts;
* request costs - query-string parsing, execution profiles to cost numbers, the
  query-keyed cost table, as-of lookups and the per-strategy online cost model;
* puzzle tables - admission rules, cells, candidates, exact cover and a
  distributed solver.

``gridfleet.operators`` holds DataFrame -> DataFrame functions,
``gridfleet.plans`` the jobs that read raw tables under a root folder,
``gridfleet.streaming`` the Structured Streaming versions, and
``gridfleet.sources`` the table schemas, text cost log and versioned tables.
"""
