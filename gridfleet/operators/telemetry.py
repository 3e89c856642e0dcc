"""CPU telemetry: period peaks, windowed utilisation and the fleet scaling vote.

The autoscaler evaluates every ``step`` seconds. At an evaluation time t it looks
back ``lookback`` seconds, takes each instance's largest CPU sample per
``period``-second period, reduces those peaks with a metric (the lower median by
default) and classifies the instance as overloaded, underloaded or normal. The
fleet then votes: scale out, scale in or hold, within its size limits.

All windows are epoch-aligned in UTC, so every step is a grouping on event time.
Repeated and late samples change nothing: the peak is a maximum and windows are
computed over the whole table, whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfleet.functions.metrics import Reducer, lower_median, mean_or_zero, nearest_rank
from gridfleet.functions.timeutil import utc_day, utc_floor

INSTANCE = ["fleet_id", "instance_id"]


def scan_metrics(samples: DataFrame, at: Column, lookback: int = 360) -> DataFrame:
    """Samples with ``at - lookback <= ts < at``; a range filter Parquet can push down."""
    start = at - F.make_interval(secs=F.lit(lookback))
    return samples.where((F.col("ts") >= start) & (F.col("ts") < at)).select(
        "fleet_id", "instance_id", "ts", "cpu"
    )


def period_peaks(samples: DataFrame, period: int = 60) -> DataFrame:
    """Largest non-null CPU per instance and epoch-aligned period.

    Map-side partial aggregation reduces each task's samples to one row per
    instance-period before the shuffle, so a busy instance spreads over many
    reducers by period.
    """
    return (
        samples.where(F.col("cpu").isNotNull())
        .groupBy(*INSTANCE, F.window("ts", f"{period} seconds").alias("w"))
        .agg(F.max("cpu").alias("peak"))
        .select(*INSTANCE, F.col("w.start").alias("period_start"), "peak")
    )


def _windowed(
    peaks: DataFrame, lookback: int, step: int, period: int, min_peaks: int, value: Column, name: str
) -> DataFrame:
    # A sliding window over period starts: a peak at p falls in the windows
    # [t - lookback, t) with t a multiple of step; the whole period must end by t.
    # Each peak is thus in several. It is sent to the task of its instance and day first, and copied
    # there: by explode, as F.window with overlaps makes Spark send all the copies once more.
    start, before = F.col("period_start"), F.make_interval(secs=F.lit(lookback))
    days = F.explode(F.sequence(utc_day(start), utc_day(start + before)))
    times = F.explode(F.sequence(utc_floor(start, step) + before, start, F.make_interval(secs=F.lit(-step))))
    out = (
        peaks.select(*INSTANCE, "period_start", "peak", days.alias("day")).repartition(*INSTANCE, "day")
        .select(*INSTANCE, "period_start", "peak", "day", times.alias("eval_ts"))
        .where((F.col("eval_ts") > start) & (F.col("day") == utc_day("eval_ts")))
        .groupBy(*INSTANCE, "day", "eval_ts")
        .agg(F.count("peak").alias("n_peaks"), value.alias(name))
        .where(F.col("n_peaks") >= min_peaks)
        .select(*INSTANCE, "eval_ts", F.col("n_peaks").cast("int"), name)
    )
    if step % period:
        raise ValueError("step must be a multiple of period, so periods never straddle t")
    return out


def window_utilisation(
    peaks: DataFrame,
    lookback: int = 360,
    step: int = 120,
    period: int = 60,
    min_peaks: int = 5,
    reducer: Reducer = lower_median,
) -> DataFrame:
    """Reduce each instance's peaks per evaluation window; windows with too few peaks are skipped.

    The default minimum is ``lookback / period - 1`` peaks, and zero is never accepted.
    """
    min_peaks = max(1, min_peaks)
    return _windowed(peaks, lookback, step, period, min_peaks, reducer("peak"), "utilisation")


def metric_average(
    peaks: DataFrame, lookback: int = 360, step: int = 120, period: int = 60, min_peaks: int = 5
) -> DataFrame:
    """The mean reducer over the same windows (empty input gives 0.0)."""
    out = _windowed(peaks, lookback, step, period, max(1, min_peaks), mean_or_zero("peak"), "value")
    return out.drop("n_peaks")


def hourly_metric(samples: DataFrame, p: float = 0.5) -> DataFrame:
    """Nearest-rank percentile of distinct samples per instance and UTC hour."""
    return (
        samples.where(F.col("cpu").isNotNull())
        .select(*INSTANCE, "ts", "cpu")
        .dropDuplicates()
        .groupBy(*INSTANCE, utc_floor("ts", 3600).alias("hour"))
        .agg(nearest_rank("cpu", p).alias("value"))
    )


def classify_load(util: DataFrame, low: float = 40.0, high: float = 60.0, time: str = "eval_ts") -> DataFrame:
    """Overloaded if utilisation >= high, else underloaded if <= low, else normal."""
    u = F.col("utilisation")
    state = (
        F.when(u >= high, "overloaded").when(u <= low, "underloaded").otherwise("normal")
    )
    return util.select(*INSTANCE, time, "utilisation", state.alias("state"))


def vote_counts() -> list[Column]:
    """Aggregates that a fleet's vote needs of its instances' states."""
    return [
        F.count("*").cast("int").alias("n_workers"),
        F.count_if(F.col("state") == "overloaded").cast("int").alias("n_over"),
        F.count_if(F.col("state") == "underloaded").cast("int").alias("n_under"),
    ]


def vote(counts: DataFrame, min_n: int = 1, max_n: int = 5) -> DataFrame:
    """Balance and action from the ``vote_counts`` of a fleet at one evaluation time."""
    over, under, n = F.col("n_over"), F.col("n_under"), F.col("n_workers")
    balance = (
        F.when((over > 0) & (under > 0), "imbalanced")
        .when(over > 0, "overloaded")
        .when(under > 0, "underloaded")
        .otherwise("balanced")
    )
    action = (
        F.when((over > under) & (n < max_n), "out")
        .when((under > over) & (n > min_n), "in")
        .otherwise("hold")
    )
    return counts.select("fleet_id", "eval_ts", "n_workers", "n_over", "n_under",
                         balance.alias("balance"), action.alias("action"))


def scaling_advice(states: DataFrame, min_n: int = 1, max_n: int = 5) -> DataFrame:
    """The fleet vote per evaluation time; normal instances are counted but do not vote."""
    return vote(states.groupBy("fleet_id", "eval_ts").agg(*vote_counts()), min_n, max_n)


def fleet_scaling_advice(samples: DataFrame, **kwargs) -> DataFrame:
    """Samples to advice: peaks, lower-median windows, classification and the vote."""
    low = kwargs.pop("low", 40.0)
    high = kwargs.pop("high", 60.0)
    min_n = kwargs.pop("min_n", 1)
    max_n = kwargs.pop("max_n", 5)
    period = kwargs.get("period", 60)
    util = window_utilisation(period_peaks(samples, period), **kwargs)
    return scaling_advice(classify_load(util, low, high), min_n, max_n)


def scale_in_candidate(states: DataFrame, advice: DataFrame, load_at: DataFrame) -> DataFrame:
    """The underloaded instance to drain for each 'in' vote.

    Lowest utilisation wins; ties go to more free slots, then lower total cost,
    then lower instance id. ``load_at`` gives (fleet_id, instance_id, eval_ts,
    free_slots, total_cost) for running workers; others count 0 and 0.
    """
    votes = advice.where(F.col("action") == "in").select("fleet_id", "eval_ts")
    under = states.where(F.col("state") == "underloaded").join(
        votes, ["fleet_id", "eval_ts"], "left_semi"
    )
    ranked = under.join(load_at, [*INSTANCE, "eval_ts"], "left").select(
        "fleet_id", "eval_ts", "instance_id", "utilisation",
        F.coalesce("free_slots", F.lit(0)).alias("free_slots"),
        F.coalesce("total_cost", F.lit(0)).alias("total_cost"),
    )
    order = F.struct(
        F.col("utilisation"), -F.col("free_slots"), F.col("total_cost"), F.col("instance_id")
    )
    return (
        ranked.groupBy("fleet_id", "eval_ts")
        .agg(F.min_by(F.struct("instance_id", "utilisation"), order).alias("pick"))
        .select("fleet_id", "eval_ts", "pick.instance_id", "pick.utilisation")
    )


def fleet_cpu_percentiles_approx(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily CPU percentiles per fleet from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a fleet of any size costs constant memory per task.
    """
    return (
        samples.where(F.col("cpu").isNotNull())
        .groupBy("fleet_id", utc_day("ts").alias("day"))
        .agg(
            F.count("cpu").alias("n"),
            F.percentile_approx("cpu", [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .select("fleet_id", "day", "n", F.col("q")[0].alias("p50"),
                F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def _mean(peaks: Column) -> Column:
    return F.aggregate(peaks, F.lit(0.0), lambda total, x: total + x) / F.size(peaks)


#: Ways of turning an instance's peaks in one window, an ascending array, into its utilisation.
REDUCERS: dict[str, Callable[[Column], Column]] = {
    "median": lambda peaks: F.get(peaks, F.floor((F.size(peaks) - 1) / 2).cast("int")),
    "average": _mean,
    "percentile": lambda peaks: F.get(peaks, (F.ceil(F.size(peaks) * 3 / 4) - 1).cast("int")),
    "trimmed": lambda peaks: _mean(F.slice(peaks, F.lit(2), F.greatest(F.size(peaks) - 2, F.lit(0)))),
}


def compare_reducers(samples: DataFrame, reducers: dict[str, Callable[[Column], Column]] | None = None,
                     low: float = 40.0, high: float = 60.0, min_n: int = 1, max_n: int = 5,
                     period: int = 60, lookback: int = 360, step: int = 120, min_peaks: int = 5) -> DataFrame:
    """One row per reducer and fleet: its votes by action, and how many differ from those of the lower median.

    A reducer takes the column of a window's peaks, an ascending array of doubles, and returns a
    number: built-in functions, or a ``pandas_udf`` of one's own. A null keeps the instance from
    both sides of the vote. Windows are formed once for all reducers.
    """
    rules = REDUCERS if reducers is None else reducers
    windows = _windowed(period_peaks(samples, period), lookback, step, period, max(1, min_peaks),
                        F.array_sort(F.collect_list("peak")), "peaks")
    reduced = windows.select(*INSTANCE, "eval_ts", REDUCERS["median"](F.col("peaks")).alias("usual"),
                             *[rule(F.col("peaks")).cast("double").alias(f"own {i}") for i, rule in enumerate(rules.values())])
    kinds = F.array(F.struct(F.lit(None).cast("string").alias("reducer"), F.col("usual").alias("utilisation")), *[
        F.struct(F.lit(name).alias("reducer"), F.col(f"own {i}").alias("utilisation")) for i, name in enumerate(rules)])
    u = F.col("utilisation")
    state = F.when(u >= high, "overloaded").when(u <= low, "underloaded").otherwise("normal")
    counts = (reduced.select("fleet_id", "eval_ts", F.inline(kinds)).withColumn("state", state)
              .groupBy("fleet_id", "eval_ts", "reducer").agg(*vote_counts()))
    votes = vote(counts.withColumn("eval_ts", F.struct("eval_ts", "reducer")), min_n, max_n)
    # All reducers' votes of a fleet at one time, a handful, meet in one row.
    together = votes.groupBy("fleet_id", "eval_ts.eval_ts").agg(
        F.max(F.when(F.col("eval_ts.reducer").isNull(), F.col("action"))).alias("usual"),
        F.collect_list(F.when(F.col("eval_ts.reducer").isNotNull(), F.struct("eval_ts.reducer", "action"))).alias("own"))
    actions = [F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ("out", "in", "hold")]
    return (together.select("fleet_id", "usual", F.inline("own")).groupBy("reducer", "fleet_id")
            .agg(F.count("*").alias("n_votes"), *actions,
                 F.count_if(F.col("action") != F.col("usual")).alias("n_differ")))
