"""Periodic ticks in event time. A tick at `tick_s` closes the interval [tick_s - period_s, tick_s)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MICROS_PER_SECOND, align_down, interval_end
from wordtide.functions.numbers import integer_divide
from wordtide.operators.joins import skew_join
from wordtide.operators.ordered import with_row_number, with_running_aggregates
from wordtide.storage import checkpointed

DEFAULT_PERIOD_S = 5
DEFAULT_OVERRIDE_S = 10
DEFAULT_BUNDLE_ROWS = 20

# Transcript line templates for each stage's ticks, and the tie-break order for lines with equal timestamps.
TICK_LINE = "__system{period_s}"
OVERRIDE_LINE = "===>__system{period_s}"
LINE_KINDS = ("tick", "count", "override", "data")

_TICKS_PER_CHUNK = 4096


def generate_ticks(time_ranges: DataFrame) -> DataFrame:
    """Generate one `tick_s` row every `period_s` from `from_s` through `to_s` for each time range.

    Ranges are chunked and repartitioned first, so no single task has to expand a long range.
    """
    period = F.col("period_s").cast("bigint")
    range_end = F.col("to_s")
    chunk_s = period * _TICKS_PER_CHUNK
    return (
        time_ranges.filter(F.col("from_s") <= range_end)
        .withColumn("from_s", F.explode(F.sequence("from_s", range_end, chunk_s)))
        .repartition(*time_ranges.columns)
        .withColumn(
            "tick_s",
            F.explode(
                F.sequence(
                    "from_s", F.least(F.col("from_s") + chunk_s - 1, range_end), period
                )
            ),
        )
        .drop("from_s", "to_s")
    )


def tick_number(first_tick_s: Column | int) -> Column:
    """Return the 1-based index of a row's `tick_s`, counting from `first_tick_s`."""
    return integer_divide(F.col("tick_s") - first_tick_s, F.col("period_s")) + 1


def count_rows_per_interval(
    events: DataFrame, period_s: int = DEFAULT_PERIOD_S
) -> DataFrame:
    """Count rows in each non-empty interval, using a single job-wide period.

    Output columns: tick_s, n_rows, period_s.
    """
    return (
        events.filter(F.col("ts").isNotNull())
        .groupBy(interval_end("ts", period_s).alias("tick_s"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("period_s", F.lit(period_s))
    )


def with_feed_periods(
    feeds: DataFrame, settings: DataFrame, default_s: int = DEFAULT_PERIOD_S
) -> DataFrame:
    """Add `period_s`, using the feed's configured period if positive and the job-wide default otherwise."""
    overrides = settings.filter(F.col("period_s") > 0).select("feed", "period_s")
    return feeds.join(overrides, "feed", "left").fillna({"period_s": default_s})


def count_rows_per_feed_interval(
    events: DataFrame, settings: DataFrame, default_s: int = DEFAULT_PERIOD_S
) -> DataFrame:
    """Count rows per feed in each non-empty interval, using that feed's period.

    Rows are pre-aggregated per second before joining the settings, so a high-volume feed cannot skew the join.

    Output columns: feed, period_s, tick_s, n_rows.
    """
    per_second = (
        events.dropna(subset=["ts", "feed"])
        .groupBy("feed", F.unix_seconds("ts").alias("second"))
        .count()
    )
    tick = align_down(F.col("second"), F.col("period_s")) + F.col("period_s")
    return (
        with_feed_periods(per_second, settings, default_s)
        .groupBy("feed", "period_s", tick.alias("tick_s"))
        .agg(F.sum("count").alias("n_rows"))
    )


def fill_idle_ticks(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill gaps between interval counts with zero-count ticks.

    Output columns: `by`, tick_s, period_s, num, n_rows.
    """
    time_ranges = counts.groupBy(*by, "period_s").agg(
        F.min("tick_s").alias("from_s"), F.max("tick_s").alias("to_s")
    )
    return (
        generate_ticks(time_ranges.withColumn("first_tick_s", F.col("from_s")))
        .join(counts.drop("period_s"), [*by, "tick_s"], "left")
        .select(
            *by,
            "tick_s",
            "period_s",
            tick_number(F.col("first_tick_s")).alias("num"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        )
    )


def find_feed_gaps(counts: DataFrame) -> DataFrame:
    """Find gaps in `count_rows_per_feed_interval` output without materializing idle ticks.

    Output columns: feed, start_s, end_s, n_ticks, period_s.
    """
    gaps = counts.withColumns(
        {
            "start_s": F.lag("tick_s").over(
                Window.partitionBy("feed").orderBy("tick_s")
            ),
            "end_s": F.col("tick_s") - F.col("period_s"),
        }
    )
    n_ticks = integer_divide(F.col("end_s") - F.col("start_s"), F.col("period_s"))
    return gaps.filter(n_ticks > 0).select(
        "feed", "start_s", "end_s", n_ticks.alias("n_ticks"), "period_s"
    )


def bundle_sentences(
    events: DataFrame,
    bundle_size: int = DEFAULT_BUNDLE_ROWS,
    period_s: int = DEFAULT_PERIOD_S,
) -> DataFrame:
    """Group each feed's sentences into bundles, closed on reaching the 'size' limit or at the next 'tick'.

    Output columns: feed, bundle_no, first_seq, closed_by, sentences.
    """
    rows = events.dropna(subset=["ts", "feed"]).select(
        "feed",
        interval_end("ts", period_s).alias("tick_s"),
        F.unix_micros("ts").alias("at_us"),
        "seq",
        F.coalesce("sentence", F.lit("")).alias("sentence"),
    )
    interval_keys = ["feed", "tick_s"]
    bundles = (
        with_row_number(rows, interval_keys, ["at_us", "seq"], "position")
        .groupBy(
            *interval_keys,
            integer_divide(F.col("position") + (bundle_size - 1), bundle_size).alias(
                "in_interval"
            ),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "seq", "sentence"))).alias(
                "members"
            )
        )
        .withColumn("seq", F.col("members")[0]["seq"])
    )
    n_bundles = integer_divide(F.col("count") + (bundle_size - 1), bundle_size)
    running_total = F.sum(n_bundles).over(Window.partitionBy("feed").orderBy("tick_s"))
    offsets = (
        rows.groupBy(*interval_keys)
        .count()
        .select(*interval_keys, (running_total - n_bundles).alias("n_before"))
    )
    return skew_join(bundles, offsets, interval_keys, ["seq"], like=rows).select(
        "feed",
        (F.col("n_before") + F.col("in_interval")).alias("bundle_no"),
        F.col("seq").alias("first_seq"),
        F.when(F.size("members") == bundle_size, "size")
        .otherwise("tick")
        .alias("closed_by"),
        F.col("members.sentence").alias("sentences"),
    )


def compute_vocabulary_growth(
    sentences: DataFrame, period_s: int = DEFAULT_PERIOD_S
) -> DataFrame:
    """Compute word counts and cumulative vocabulary size at every tick, from rows with `ts` and a `words` array.

    Output columns: tick_s, n_words, n_new, vocabulary.
    """
    tick = F.col("tick_s")
    has_word = F.col("word").isNotNull()
    active_ticks = checkpointed(
        sentences.filter(F.col("ts").isNotNull())
        .select(
            interval_end("ts", period_s).alias("tick_s"),
            F.explode_outer("words").alias("word"),
        )
        .groupBy("word", tick)
        .count()
        .withColumn(
            "is_new", has_word & (tick == F.min(tick).over(Window.partitionBy("word")))
        )
        .groupBy(tick)
        .agg(
            F.sum(F.when(has_word, F.col("count"))).alias("n_words"),
            F.count_if("is_new").alias("n_new"),
        )
    )
    time_range = active_ticks.agg(
        F.min(tick).alias("from_s"),
        F.max(tick).alias("to_s"),
        F.lit(period_s).alias("period_s"),
    )
    ticks = checkpointed(
        generate_ticks(time_range)
        .select(tick)
        .join(active_ticks, "tick_s", "left")
        .fillna(0)
    )
    return with_running_aggregates(
        ticks, [], ["tick_s"], sums={"vocabulary": F.col("n_new")}
    )


def run_counting_stage(
    ticks: DataFrame, sentences: DataFrame, period_s: int
) -> tuple[DataFrame, DataFrame]:
    """Run the first timed stage, which records its ticks and sentences and emits only tick numbers downstream.

    Returns the transcript lines and the tick numbers (tick_s, num).
    """
    data_lines = sentences.select(
        "at_us", F.lit("data").alias("kind"), "seq", F.col("sentence").alias("line")
    )
    transcript = _build_tick_lines(
        ticks, "tick", F.lit(TICK_LINE.format(period_s=period_s))
    ).unionByName(data_lines)
    return transcript, ticks.select("tick_s", "num")


def run_override_stage(
    ticks: DataFrame, tick_numbers: DataFrame, period_s: int
) -> DataFrame:
    """Return the second timed stage's transcript lines: upstream tick numbers and ticks at its own period."""
    override_lines = _build_tick_lines(
        ticks, "override", F.lit(OVERRIDE_LINE.format(period_s=period_s))
    )
    return override_lines.unionByName(
        _build_tick_lines(tick_numbers, "count", F.col("num").cast("string"))
    )


def with_line_numbers(lines: DataFrame, offset: int = 0) -> DataFrame:
    """Add `line_no`, numbering transcript lines by time, kind and seq, starting at `offset` + 1."""
    ranked = lines.withColumn(
        "_kind_rank", F.array_position(F.lit(list(LINE_KINDS)), F.col("kind"))
    )
    numbered = with_row_number(ranked, [], ["at_us", "_kind_rank", "seq"], "line_no")
    return numbered.withColumn("line_no", F.col("line_no") + offset).drop("_kind_rank")


def _build_tick_lines(ticks: DataFrame, kind: str, line: Column) -> DataFrame:
    return ticks.select(
        (F.col("tick_s") * MICROS_PER_SECOND).alias("at_us"),
        F.lit(kind).alias("kind"),
        F.lit(0).cast("bigint").alias("seq"),
        line.alias("line"),
    )
