"""Online cost estimates from a request stream, with the models kept as versioned state.

Each micro-batch (in ``foreachBatch``) works on a static DataFrame:

1. new requests are parsed and looked up, as of their arrival, in the cost log
   (the same skew-safe as-of join as the batch job);
2. they join a pending pool; the pool's rows older than the newest event time
   minus the allowed lateness are released - no earlier row can still arrive;
3. released rows run through the segmented online model, continuing the
   per-strategy weights kept from earlier batches, and their estimates are
   written to a folder named by the batch id;
4. the new weights, the pool and the event-time frontier are published as
   state version ``batch_id + 1`` with one rename.

A batch that runs again after a failure finds its version published and only
rewrites its own output folder, so restarts neither lose nor double rows.
Repeated request rows are dropped by request id in the pool, and copies that
arrive after their original was released are older than the frontier. A request
that arrives later than allowed gets no estimate; it goes to the folder ``late``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.operators import cost_model as cm
from gridfleet.operators import costs as co
from gridfleet.session import hadoop_fs, rename_new
from gridfleet.sources import versioned
from gridfleet.sources.tables import read_stream
from gridfleet.streaming.jobs import read_batches, run_to_end

POOL_SCHEMA = "request_id BIGINT, strategy STRING, ts TIMESTAMP, un INT, n1 INT, n2 INT, y BIGINT"
WEIGHTS_SCHEMA = "strategy STRING, w1 DOUBLE, w2 DOUBLE, bias DOUBLE"
META_SCHEMA = "max_us BIGINT, released_us BIGINT"


def _state(spark: SparkSession, root: str, below: int) -> tuple[DataFrame, DataFrame, tuple[int | None, int | None]]:
    vs = [v for v in versioned.versions(spark, root) if v < below]
    if not vs:
        return (spark.createDataFrame([], WEIGHTS_SCHEMA), spark.createDataFrame([], POOL_SCHEMA), (None, None))
    base = f"{root}/v={vs[-1]:08d}"
    meta = spark.read.parquet(f"{base}/meta").first()
    return (spark.read.parquet(f"{base}/weights"), spark.read.parquet(f"{base}/pool"),
            (meta["max_us"], meta["released_us"]))


def _publish(spark: SparkSession, root: str, target: int, tables: dict[str, DataFrame]) -> None:
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    fs, src = hadoop_fs(spark, staging)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(src, "_SUCCESS")).close()
    rename_new(spark, staging, f"{root}/v={target:08d}")


def estimates_batch(batch: DataFrame, batch_id: int, cost_log: DataFrame, state_root: str, out: str,
                    late_out: str, lateness_us: int) -> None:
    spark = batch.sparkSession
    target = batch_id + 1
    weights, pool, (max_us, released_us) = _state(spark, state_root, target)
    feats = co.request_features(batch)
    looked = co.costs_as_of(batch, cost_log).select("request_id", F.col("stored_cost").alias("y"))
    fresh = feats.join(looked, "request_id").select("request_id", "strategy", "ts", "un", "n1", "n2", "y")
    if released_us is not None:
        # Copies of requests that have their estimate already are no late ones.
        known = read_batches(spark, out, cm.ESTIMATE_SCHEMA).select("request_id")
        late = fresh.where(F.unix_micros("ts") < released_us).join(known, "request_id", "left_anti")
        late.write.mode("overwrite").parquet(f"{late_out}/batch_id={batch_id:012d}")
        fresh = fresh.where(F.unix_micros("ts") >= released_us)
    fresh = fresh.persist()
    newest = fresh.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
    max_us = max(x for x in (max_us, newest) if x is not None) if (max_us or newest) is not None else None
    everything = pool.unionByName(fresh).dropDuplicates(["request_id"])
    frontier = None if max_us is None else max_us - lateness_us
    if frontier is not None and released_us is not None:
        frontier = max(frontier, released_us)
    ready = everything.where(F.unix_micros("ts") < frontier) if frontier is not None else everything.limit(0)
    keep = everything.where(F.unix_micros("ts") >= frontier) if frontier is not None else everything
    ready = ready.persist()
    initial = weights if weights.take(1) else None
    est = cm.online_estimates(ready, initial=initial)
    est.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id:012d}")
    fitted = cm.fit_models(ready, initial=initial).select("strategy", "w1", "w2", "bias")
    new_weights = weights.join(fitted.select("strategy"), "strategy", "left_anti").unionByName(fitted)
    if versioned.versions(spark, state_root) and target in versioned.versions(spark, state_root):
        return
    meta = spark.createDataFrame([(max_us, frontier)], META_SCHEMA)
    _publish(spark, state_root, target, {"weights": new_weights, "pool": keep, "meta": meta})
    fresh.unpersist()
    ready.unpersist()


def stream_cost_estimates(spark: SparkSession, source: str, cost_log: DataFrame, out: str, checkpoint: str,
                          lateness_s: int = 900, max_files: int | None = None,
                          closing: str | None = None) -> DataFrame:
    """Run the estimator over everything available in ``source``; return the estimates written so far."""
    stream = read_stream(spark, source, "requests", max_files, closing)
    state_root = f"{checkpoint}/model-state"

    def step(batch: DataFrame, batch_id: int) -> None:
        estimates_batch(batch, batch_id, cost_log, state_root, f"{out}/estimates",
                        f"{out}/late", lateness_s * 1_000_000)

    q = stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{checkpoint}/stream").trigger(
        availableNow=True).start()
    run_to_end(q)
    return read_batches(spark, f"{out}/estimates", cm.ESTIMATE_SCHEMA)
