"""The balancer's per-strategy linear cost model, trained online on stored-cost hits.

Features are x = (un, n2 * n1, 1); a prediction is w . x. Each hit with stored
cost y takes one squared-loss gradient step, w <- w - 2 * eta * (w . x - y) * x,
starting from w = (100000, 100000, 0) with eta = 1.5e-6. A miss is estimated
with the current weights and does not train.

The pass is ordered, and there are only a few model keys, so one task per key
would not scale. Each step is an affine map of w, w <- (I - 2 eta x x^T) w +
2 eta y x, and affine maps compose. So:

1. rows are cut into (key, time segment), at most SEGMENT_ROWS each; each
   segment folds its hits into one map (M, v) in parallel;
2. the maps - one small row per segment - are applied in order per key to give
   every segment's start weights;
3. each segment replays its own rows from those weights, exactly as the
   sequential loop would, producing estimates (or final weights).

Only segment boundaries see the composed maps' rounding (relative ~1e-15).
Steps overshoot once ||x||^2 > 1 / eta (large boards); the arithmetic is kept,
and non-finite weights are reported as diverged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfleet.functions.timeutil import utc_floor
from gridfleet.session import cut_lineage

W0 = (100000.0, 100000.0, 0.0)
ETA = 1.5e-6
KEY = "strategy"
SEGMENT_ROWS = 20_000
INT64_LIMIT = 9.223372036854775807e18

MAP_SCHEMA = (
    "strategy STRING, seg TIMESTAMP, n_steps BIGINT, i1 DOUBLE, i2 DOUBLE, i3 DOUBLE, "
    "m00 DOUBLE, m01 DOUBLE, m02 DOUBLE, m10 DOUBLE, m11 DOUBLE, m12 DOUBLE, "
    "m20 DOUBLE, m21 DOUBLE, m22 DOUBLE, v0 DOUBLE, v1 DOUBLE, v2 DOUBLE"
)
START_SCHEMA = "strategy STRING, seg TIMESTAMP, s1 DOUBLE, s2 DOUBLE, s3 DOUBLE"
ESTIMATE_SCHEMA = (
    "request_id BIGINT, strategy STRING, source STRING, estimate DOUBLE, cost BIGINT, diverged BOOLEAN"
)
FINAL_SCHEMA = "strategy STRING, seg TIMESTAMP, w1 DOUBLE, w2 DOUBLE, bias DOUBLE, n_steps BIGINT"


def features(df: DataFrame) -> DataFrame:
    """Add x1 = un, x2 = n2 * n1 (as doubles; absent values are 0)."""
    return df.withColumn("x1", F.col("un").cast("double")).withColumn(
        "x2", F.col("n2").cast("double") * F.col("n1").cast("double")
    )


def predict(df: DataFrame, models: DataFrame) -> DataFrame:
    """w1 * un + w2 * n2 * n1 + bias with the row's strategy model, else the initial weights."""
    m = models.select(KEY, "w1", "w2", "bias")
    j = features(df).join(m, KEY, "left")
    w1 = F.coalesce("w1", F.lit(W0[0]))
    w2 = F.coalesce("w2", F.lit(W0[1]))
    b = F.coalesce("bias", F.lit(W0[2]))
    return j.withColumn("prediction", w1 * F.col("x1") + w2 * F.col("x2") + b).drop("w1", "w2", "bias")


def truncate_cost(x: F.Column) -> F.Column:
    """Truncate toward zero into 64 bits; null when not finite or out of range."""
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    in_range = (x >= F.lit(-INT64_LIMIT)) & (x < F.lit(INT64_LIMIT))
    return F.when(x.isNotNull() & finite & in_range, x.cast("bigint"))


def _nan_for_null(*names: str) -> dict[str, F.Column]:
    """Columns that are never null: pandas hands NaN back as null, and a diverged model must stay diverged."""
    return {c: F.coalesce(c, F.lit(math.nan)) for c in names}


# ---- per-segment pandas steps (run inside tasks, one segment at a time) ----

def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["ts", "request_id"], kind="mergesort")


def segment_map(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fold a segment's hits, in order, into one affine map w -> M w + v."""
    pdf = _ordered(pdf)
    hits = pdf[pdf["y"].notna()]
    m = np.eye(3)
    v = np.zeros(3)
    with np.errstate(all="ignore"):
        for x1, x2, y in zip(hits["x1"].to_numpy(), hits["x2"].to_numpy(), hits["y"].to_numpy()):
            x = np.array([x1, x2, 1.0])
            a = np.eye(3) - 2.0 * ETA * np.outer(x, x)
            m = a @ m
            v = a @ v + 2.0 * ETA * float(y) * x
    row = {KEY: pdf[KEY].iloc[0], "seg": pdf["seg"].iloc[0], "n_steps": len(hits),
           "i1": pdf["i1"].iloc[0], "i2": pdf["i2"].iloc[0], "i3": pdf["i3"].iloc[0]}
    for i in range(3):
        for j in range(3):
            row[f"m{i}{j}"] = m[i, j]
        row[f"v{i}"] = v[i]
    return pd.DataFrame([row])


def segment_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply one key's segment maps in time order: each segment's start weights."""
    pdf = pdf.sort_values("seg", kind="mergesort")
    w = np.array([pdf["i1"].iloc[0], pdf["i2"].iloc[0], pdf["i3"].iloc[0]], dtype=float)
    out = []
    with np.errstate(all="ignore"):
        for r in pdf.itertuples(index=False):
            out.append((r.strategy, r.seg, w[0], w[1], w[2]))
            m = np.array([[r.m00, r.m01, r.m02], [r.m10, r.m11, r.m12], [r.m20, r.m21, r.m22]])
            w = m @ w + np.array([r.v0, r.v1, r.v2])
    return pd.DataFrame(out, columns=[KEY, "seg", "s1", "s2", "s3"])


def _replay(pdf: pd.DataFrame):
    pdf = _ordered(pdf)
    w = np.array([pdf["s1"].iloc[0], pdf["s2"].iloc[0], pdf["s3"].iloc[0]])
    rows = []
    steps = 0
    with np.errstate(all="ignore"):
        for rid, x1, x2, y in zip(pdf["request_id"].to_numpy(), pdf["x1"].to_numpy(),
                                  pdf["x2"].to_numpy(), pdf["y"].to_numpy()):
            x = np.array([x1, x2, 1.0])
            if y is not None and not (isinstance(y, float) and math.isnan(y)):
                est = float(y)
                w = w - ETA * 2.0 * (float(w @ x) - float(y)) * x
                steps += 1
                source = "stored"
            else:
                est = float(w @ x)
                source = "model"
            rows.append((int(rid), est, source, not bool(np.all(np.isfinite(w)))))
    return rows, w, steps


def replay_estimates(pdf: pd.DataFrame) -> pd.DataFrame:
    """Estimates for a segment's requests from its start weights, in order."""
    rows, _, _ = _replay(pdf)
    key = pdf[KEY].iloc[0]
    out = []
    for rid, est, source, diverged in rows:
        finite = math.isfinite(est)
        cost = int(est) if finite and -INT64_LIMIT <= est < INT64_LIMIT else None
        out.append((rid, key, source, est, cost, diverged))
    return pd.DataFrame(out, columns=["request_id", KEY, "source", "estimate", "cost", "diverged"]).astype(
        {"cost": "Int64"}
    )


def replay_final(pdf: pd.DataFrame) -> pd.DataFrame:
    """A segment's end weights and hit count."""
    _, w, steps = _replay(pdf)
    return pd.DataFrame([(pdf[KEY].iloc[0], pdf["seg"].iloc[0], w[0], w[1], w[2], steps)],
                        columns=[KEY, "seg", "w1", "w2", "bias", "n_steps"])


# ---- the Spark plan ----

def _segments(rows: DataFrame, segment_seconds: int, initial: DataFrame | None) -> DataFrame:
    """rows: request_id, strategy, ts, un, n1, n2, y (null for a miss); initial: strategy, w1, w2, bias."""
    span = utc_floor("ts", segment_seconds)
    place = F.row_number().over(Window.partitionBy(KEY, span).orderBy("ts", "request_id")) - 1
    # Full segments of one time span are told apart, in order, by microseconds.
    part = F.timestamp_micros(F.unix_micros(span) + F.floor(place / SEGMENT_ROWS))
    seg = cut_lineage(features(rows).withColumn("seg", part).select(
        "request_id", KEY, "ts", "seg", "x1", "x2", F.col("y").cast("double").alias("y")))
    if initial is None:
        return seg.select("*", F.lit(W0[0]).alias("i1"), F.lit(W0[1]).alias("i2"), F.lit(W0[2]).alias("i3"))
    init = initial.select(KEY, F.col("w1").alias("i1"), F.col("w2").alias("i2"), F.col("bias").alias("i3"))
    return seg.join(init, KEY, "left").select(
        *seg.columns, *[F.coalesce(c, F.lit(v)).alias(c) for c, v in zip(("i1", "i2", "i3"), W0)])


def _with_starts(seg_rows: DataFrame) -> DataFrame:
    maps = seg_rows.groupBy(KEY, "seg").applyInPandas(segment_map, MAP_SCHEMA)
    starts = maps.groupBy(KEY).applyInPandas(segment_starts, START_SCHEMA)
    return seg_rows.join(starts, [KEY, "seg"])


def online_estimates(rows: DataFrame, segment_seconds: int = 3600, initial: DataFrame | None = None) -> DataFrame:
    """Per request: stored cost on a hit (then train), else the current model's estimate.

    ``initial`` (strategy, w1, w2, bias) continues models from earlier rows;
    keys without a row start from the default weights.
    """
    seg_rows = _segments(rows, segment_seconds, initial)
    return (_with_starts(seg_rows).groupBy(KEY, "seg").applyInPandas(replay_estimates, ESTIMATE_SCHEMA)
            .withColumns(_nan_for_null("estimate")))


def fit_models(rows: DataFrame, segment_seconds: int = 3600, initial: DataFrame | None = None) -> DataFrame:
    """Final weights per key after one ordered pass over its hits (continuing ``initial`` models)."""
    seg_rows = _segments(rows.where(F.col("y").isNotNull()), segment_seconds, initial)
    ends = _with_starts(seg_rows).groupBy(KEY, "seg").applyInPandas(replay_final, FINAL_SCHEMA).withColumns(
        _nan_for_null("w1", "w2", "bias"))
    total = ends.groupBy(KEY).agg(
        F.max_by(F.struct("w1", "w2", "bias"), "seg").alias("w"), F.sum("n_steps").alias("n_steps")
    )
    finite = F.forall(F.array("w.w1", "w.w2", "w.bias"), lambda c: ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return total.select(KEY, "w.w1", "w.w2", "w.bias", F.col("n_steps").cast("bigint"),
                        (~finite).alias("diverged"))
