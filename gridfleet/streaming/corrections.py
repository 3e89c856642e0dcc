"""Live scaling votes that late samples correct, however late they come.

A fleet's samples are kept as state by blocks of evaluation times: the largest
sample of each instance and period, and the vote last given for each evaluation
time. New samples touch only the blocks that they fall into. A vote is written
as soon as an instance has enough periods, and once more, with a higher
revision, whenever later samples change it.

No sample is too late, so state is never dropped. It lives in RocksDB: on the
executors' disks and in the checkpoint folder, not in their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from gridfleet.operators.telemetry import vote
from gridfleet.sources.tables import read_stream
from gridfleet.streaming.jobs import ADVICE_SCHEMA, run_to_end

STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

REVISED_SCHEMA = ADVICE_SCHEMA + ", revision INT"
_COUNTS = "fleet_id BIGINT, eval_s BIGINT, n_workers INT, n_over INT, n_under INT, revision INT"
_PEAK = np.dtype([("instance", "i8"), ("period", "i8"), ("cpu", "f8")])
_VOTE = np.dtype([("at", "i8"), ("n_workers", "i4"), ("n_over", "i4"), ("n_under", "i4"), ("revision", "i4")])


def largest(peaks: np.ndarray) -> np.ndarray:
    """The largest sample of each instance and period."""
    peaks = peaks[np.lexsort((peaks["cpu"], peaks["period"], peaks["instance"]))]
    key = peaks[["instance", "period"]]
    return peaks[np.append(key[1:] != key[:-1], True)[:len(peaks)]]


def count_votes(peaks: np.ndarray, first: np.ndarray, windows: int, min_peaks: int,
                low: float, high: float) -> np.ndarray:
    """Instances, overloaded and underloaded ones per evaluation time.

    ``first`` is the number of the first evaluation time that each peak counts for, of ``windows`` in a row.
    """
    at = (first[:, None] + np.arange(windows)).ravel()
    instance, cpu = np.repeat(peaks["instance"], windows), np.repeat(peaks["cpu"], windows)
    order = np.lexsort((cpu, instance, at))
    at, instance, cpu = at[order], instance[order], cpu[order]
    start = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (instance[1:] != instance[:-1]))[:len(at)])
    size = np.diff(np.append(start, len(at)))
    start, size = start[size >= min_peaks], size[size >= min_peaks]
    median = cpu[start + (size + 1) // 2 - 1]  # the lower one of an even number
    over = ~(median < high)  # not a number counts as the largest, as in Spark
    times, group = np.unique(at[start], return_inverse=True)
    out = np.zeros(len(times), _VOTE)
    out["at"] = times
    for name, who in (("n_workers", None), ("n_over", over), ("n_under", ~over & (median <= low))):
        out[name] = np.bincount(group, who, len(times))
    return out


def revise(votes: np.ndarray, given: np.ndarray) -> np.ndarray:
    """``votes`` with their revisions: those in ``given`` go on from there if a count changed."""
    votes = votes.copy()
    _, new, old = np.intersect1d(votes["at"], given["at"], assume_unique=True, return_indices=True)
    counts = ["n_workers", "n_over", "n_under"]
    votes["revision"][new] = given["revision"][old] + (votes[counts][new] != given[counts][old])
    return votes


def _keep_votes(period: int, lookback: int, step: int, block: int, min_peaks: int, low: float,
                high: float) -> Callable[..., Iterator[pd.DataFrame]]:
    windows = lookback // step

    def update(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        kept = state.get if state.exists else (b"", b"")
        peaks, given = np.frombuffer(bytes(kept[0]), _PEAK), np.frombuffer(bytes(kept[1]), _VOTE)
        for frame in frames:
            more = np.empty(len(frame), _PEAK)
            for name in _PEAK.names:
                more[name] = frame[name]
            peaks = largest(np.concatenate([peaks, more]))
        votes = count_votes(peaks, peaks["period"] * period // step + 1, windows, min_peaks, low, high)
        votes = revise(votes[votes["at"] // block == key[1]], given)
        state.update((peaks.tobytes(), votes.tobytes()))
        changed = votes[~np.isin(votes[["at", "revision"]], given[["at", "revision"]])]
        if len(changed):
            out = pd.DataFrame({name: changed[name] for name in _VOTE.names[1:]})
            out.insert(0, "fleet_id", key[0])
            out.insert(1, "eval_s", changed["at"] * step)
            yield out

    return update


def revised_votes(samples: DataFrame, period: int = 60, lookback: int = 360, step: int = 120, min_peaks: int = 5,
                  low: float = 40.0, high: float = 60.0, min_n: int = 1, max_n: int = 5,
                  block: int = 30) -> DataFrame:
    """Votes and their corrections from a stream of samples; state is kept for ``block`` evaluation times together."""
    if step % period or lookback % step or lookback > step * block:
        raise ValueError("step must be a multiple of period, and lookback one of step and within a block")
    at = F.floor(F.unix_micros("ts") / (period * 1_000_000))
    first = F.floor(at * period / step) + 1
    blocks = F.array_distinct(F.array(F.floor(first / block), F.floor((first + lookback // step - 1) / block)))
    counts = (samples.where("cpu is not null")
              .select("fleet_id", F.explode(blocks).alias("block"), F.col("instance_id").alias("instance"),
                      at.alias("period"), "cpu")
              .groupBy("fleet_id", "block").applyInPandasWithState(
                  _keep_votes(period, lookback, step, block, max(1, min_peaks), low, high), _COUNTS,
                  "peaks BINARY, votes BINARY", "append", GroupStateTimeout.NoTimeout))
    time = F.struct(F.timestamp_seconds("eval_s").alias("eval_ts"), "revision")
    return vote(counts.withColumn("eval_ts", time), min_n, max_n).select(
        "fleet_id", "eval_ts.eval_ts", "n_workers", "n_over", "n_under", "balance", "action", "eval_ts.revision")


def latest_votes(votes: DataFrame) -> DataFrame:
    """The row with the highest revision of each fleet and evaluation time."""
    rest = [c for c in votes.columns if c not in ("fleet_id", "eval_ts", "revision")]
    last = votes.groupBy("fleet_id", "eval_ts").agg(F.max(F.struct("revision", *rest)).alias("v"))
    return last.select("fleet_id", "eval_ts", *[f"v.{c}" for c in rest], "v.revision")


def stream_scaling_corrections(spark: SparkSession, source: str, out: str, checkpoint: str,
                               max_files: int | None = None) -> DataFrame:
    """Append votes and corrections for all samples available in ``source``; return all rows written so far."""
    votes = revised_votes(read_stream(spark, source, "cpu_samples", max_files))
    usual = spark.conf.get(STORE_CONF)
    spark.conf.set(STORE_CONF, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        query = (votes.writeStream.format("parquet").outputMode("append").option("path", out)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STORE_CONF, usual)
    run_to_end(query)
    return spark.read.schema(REVISED_SCHEMA).parquet(out)
