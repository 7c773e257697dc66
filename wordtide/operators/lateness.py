"""Event lateness, measured against the maximum event time seen so far."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MICROS_PER_SECOND
from wordtide.operators.ordered import with_running_aggregates

DEFAULT_ALLOWED_LATENESS_S = 100


def with_lateness(events: DataFrame, prior_max_us: int | None = None) -> DataFrame:
    """Add `late_us`: the running maximum event time in seq order, minus the row's event time.

    Rows with a null timestamp are dropped. `prior_max_us` is the maximum event time of any rows that
    arrived before `events`.
    """
    ts_us = F.unix_micros("ts")
    with_max = with_running_aggregates(
        events.filter(F.col("ts").isNotNull()),
        [],
        ["seq"],
        maxima={"_newest_us": ts_us},
    )
    max_ts_us = F.greatest("_newest_us", F.lit(prior_max_us).cast("bigint"))
    return with_max.withColumn("late_us", max_ts_us - ts_us).drop("_newest_us")


def build_lateness_profile(events: DataFrame) -> DataFrame:
    """Return each feed's row count, late row counts (over 0 s, 10 s and 100 s) and maximum lateness."""
    late_us = F.col("late_us")
    return (
        with_lateness(events.select("seq", "ts", "feed"))
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(late_us > 0).alias("n_behind"),
            F.count_if(late_us > 10 * MICROS_PER_SECOND).alias("n_over_10s"),
            F.count_if(late_us > 100 * MICROS_PER_SECOND).alias("n_over_100s"),
            F.max(late_us).alias("max_late_us"),
        )
    )
