"""Failures from log files, reducers written by users, and probes and replies that arrive apart.

The log lines, probes and replies are made up.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from gridfleet.operators.incidents import incidents
from gridfleet.operators.telemetry import REDUCERS
from gridfleet.plans import logs, telemetry
from gridfleet.sources.log_files import read_log_files, write_log_files

T0 = dt.datetime(2026, 3, 2)
HEAD = "[2026-03-02 00:00:0{}.000] [{}] [Pinger] {}"
LINES = [
    "lost head: of nothing", HEAD.format(1, "erro", "no reply"), "", "java.net.SocketException: reset: now",
    "\tat Pinger.run(Pinger.java:5)", "[2026-03-02 trunc", HEAD.format(2, "info", "fine"), "stray line",
    HEAD.format(3, "erro", "alone"), HEAD.format(4, "erro", "long"), "\tat first", *[f"\tat step {i}" for i in range(500)],
    "Timeout",
]


@pytest.mark.parametrize("bucket", [3, 100_000])
def test_traces_stay_whole(spark, tmp_path, bucket):
    lines = spark.createDataFrame([(f, 2 * i, v) for f in (1, 2) for i, v in enumerate(LINES)],
                                  "fleet_id long, line_no long, value string")
    write_log_files(lines.repartition(5), str(tmp_path / "log"))
    files = read_log_files(spark, str(tmp_path / "log"))
    assert files.exceptAll(lines).isEmpty() and files.count() == lines.count()
    got = {(r.fleet_id, r.line_no): r for r in incidents(files, bucket).collect()}
    assert set(got) == {(f, n) for f in (1, 2) for n in (2, 16, 18)}
    assert got[1, 2][3:] == ("Pinger", "no reply", 4, "java.net.SocketException", "\n".join(LINES[2:6]))
    assert got[2, 16][3:] == ("Pinger", "alone", 0, None, None)
    assert got[1, 18].exception == "Timeout" and got[1, 18].trace == "\n".join(LINES[10:])


def test_no_log(spark, tmp_path):
    write_log_files(spark.createDataFrame([(1, 1, "text")], "fleet_id long, line_no long, value string"), str(tmp_path / "l"))
    assert logs.log_incidents(spark, str(tmp_path / "l")).count() == 0


def test_reducers_match_sql(spark, sf0001):
    assert assert_matches(telemetry.scaling_rule_comparison(spark, sf0001), sf0001,
                          telemetry.SCALING_RULE_COMPARISON_SQL) > 0


def test_users_bring_their_own_reducer(spark, sf0001):
    @F.pandas_udf("double")
    def own(peaks: pd.Series) -> pd.Series:
        return peaks.map(lambda p: sorted(p)[(len(p) - 1) // 2])

    rows = telemetry.scaling_rule_comparison(spark, sf0001, {"own": own, "median": REDUCERS["median"]}).collect()
    votes = {name: sorted(r[1:] for r in rows if r.reducer == name) for name in ("own", "median")}
    assert votes["own"] == votes["median"] and {r.n_differ for r in rows} == {0}


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)
