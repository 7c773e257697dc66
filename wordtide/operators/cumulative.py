"""Cumulative word counts across sliding windows, and the top-N words by cumulative count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_S, align_down
from wordtide.operators.ranking import DEFAULT_TOP_N, get_top_words

# Ranking report format: a heading, one line per ranked word, and a footer.
REPORT_HEADING = "Top{n}:"
REPORT_LINE = "\t%s:%d"
REPORT_FOOTER = "--------->"
# Nested time block sizes for the top-N prefix scan: one hour, 15 days and about 15 years.
_BLOCK_SIZES_S = (HOUR_S, 360 * HOUR_S, 360 * 360 * HOUR_S)


def with_running_totals(counts: DataFrame) -> DataFrame:
    """Add `total` to window counts: the word's cnt summed over this and all earlier windows.

    Each word has at most one row per window, regardless of its event volume.
    """
    running_window = (
        Window.partitionBy("word")
        .orderBy("window_end_s")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumn("total", F.sum("cnt").over(running_window))


def leaders(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` words by running total after each window, including words absent from that window.

    Output columns: window_end_s, rnk, word, total.

    Totals never decrease, so a top word is either in the previous top `n` or in the top `n` of the words
    in the current window. Only those `n` entries per window are carried forward. The merge is associative,
    so it runs as a hierarchical prefix scan: each time block is aggregated into its parent, then receives
    the top `n` as of its start. No row holds more than a few hundred steps.
    """

    def merge_top_n(top_n: Column, step: Column) -> Column:
        unchanged = F.filter(
            top_n,
            lambda entry: ~F.array_contains(step["entries"]["word"], entry["word"]),
        )
        return F.slice(F.sort_array(F.concat(step["entries"], unchanged)), 1, n)

    def scan_top_n(initial: Column) -> Column:
        """Return the top-N ranking before the row's `steps` and after each step."""
        return F.aggregate(
            "steps",
            F.array(initial),
            lambda acc, step: F.array_append(
                acc, merge_top_n(F.element_at(acc, -1), step)
            ),
        )

    def group_into_blocks(steps: DataFrame, block_s: int | None) -> DataFrame:
        # A non-nullable key adds no null filter to the joins below, so both sides reuse the same shuffle.
        block = (
            [F.coalesce(align_down(F.col("time_s"), block_s), F.lit(0)).alias("time_s")]
            if block_s
            else []
        )
        return steps.groupBy(*block).agg(
            F.sort_array(F.collect_list(F.struct("time_s", "entries"))).alias("steps")
        )

    empty_ranking = F.array().cast("array<struct<falling: bigint, word: string>>")
    steps = (
        get_top_words(with_running_totals(counts), ["window_end_s"], n, "total")
        .groupBy(F.col("window_end_s").alias("time_s"))
        .agg(
            F.collect_list(F.struct((-F.col("total")).alias("falling"), "word")).alias(
                "entries"
            )
        )
    )
    levels = []
    for block_s in _BLOCK_SIZES_S:
        levels.append(group_into_blocks(steps, block_s))
        steps = levels[-1].select(
            "time_s", F.aggregate("steps", empty_ranking, merge_top_n).alias("entries")
        )
    blocks = group_into_blocks(steps, None).withColumn("earlier", empty_ranking)
    for level in reversed(levels):
        prior_top_n = F.inline(
            F.arrays_zip("steps.time_s", scan_top_n(F.col("earlier")))
        ).alias("time_s", "earlier")
        blocks = level.join(blocks.select(prior_top_n), "time_s")

    window_rankings = F.arrays_zip(
        "steps.time_s", F.slice(scan_top_n(F.col("earlier")), 2, F.size("steps"))
    )
    return (
        blocks.select(F.inline(window_rankings).alias("window_end_s", "best"))
        .select("window_end_s", F.posexplode("best").alias("place", "entry"))
        .selectExpr(
            "window_end_s", "place + 1L AS rnk", "entry.word", "-entry.falling AS total"
        )
    )


def format_ranking_reports(
    rankings: DataFrame,
    n: int = DEFAULT_TOP_N,
    measure: str = "total",
    **extra_aggs: Column
) -> DataFrame:
    """Format each window's ranking as text, returning window_end_s, report and any `extra_aggs`."""
    line = F.struct("rnk", F.format_string(REPORT_LINE, "word", measure).alias("text"))
    lines = F.sort_array(F.collect_list(line))["text"]
    report = F.concat_ws(
        "\n", F.lit(REPORT_HEADING.format(n=n)), lines, F.lit(REPORT_FOOTER)
    )
    extra_cols = [expr.alias(name) for name, expr in extra_aggs.items()]
    return rankings.groupBy("window_end_s").agg(report.alias("report"), *extra_cols)
