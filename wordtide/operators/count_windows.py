"""Count-based windows over a fixed number of consecutive rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.numbers import integer_divide
from wordtide.operators.ordered import with_row_number
from wordtide.operators.ranking import DEFAULT_TOP_N

DEFAULT_GROUP_ROWS = 10


def group_rows_by_position(
    df: DataFrame, size: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (`group_cols`, window_no, first_seq, last_seq, words) per full group of `size` rows by 1-based `position`."""
    return (
        df.groupBy(
            *group_cols, integer_divide(F.col("position") - 1, size).alias("window_no")
        )
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.collect_list("word").alias("words"),
        )
        .filter(F.size("words") == size)
    )


def build_count_windows(
    events: DataFrame, size: int = DEFAULT_GROUP_ROWS, slide: int | None = None
) -> DataFrame:
    """Return (window_no, last_seq, words) for windows of the last `size` words, emitted every `slide` words in seq order.

    Defaults to tumbling windows if `slide` is omitted. Rows after the last complete slide are dropped.
    """
    slide = size if slide is None else slide
    if not 0 < slide <= size or size % slide:
        raise ValueError("the window size must be a positive multiple of the slide")
    words = events.filter(F.col("word").isNotNull()).select("seq", "word")
    panes = group_rows_by_position(
        with_row_number(words, [], ["seq"], "position"), slide
    ).drop("first_seq")
    if size == slide:
        return panes
    pane_offset = F.col("age")
    return (
        panes.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(size // slide - 1)))
        )
        .groupBy((F.col("window_no") + pane_offset).alias("window_no"))
        .agg(
            F.max(F.when(pane_offset == 0, F.col("last_seq"))).alias("last_seq"),
            F.flatten(F.collect_list("words")).alias("words"),
        )
        .filter(F.col("last_seq").isNotNull())
    )


def count_words_per_window(windows: DataFrame) -> DataFrame:
    """Explode each window's `words` into one row per distinct word, with its `cnt`."""
    passthrough_cols = [name for name in windows.columns if name != "words"]
    counts = _with_word_counts(windows).select(
        *passthrough_cols, F.inline_outer("tally")
    )
    return counts.select(*passthrough_cols, "word", (-F.col("falling")).alias("cnt"))


def get_top_words_per_window(windows: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Explode each window's `words` into (rnk, word, cnt) rows for its `n` most frequent words."""
    passthrough_cols = [name for name in windows.columns if name != "words"]
    top_entries = F.posexplode(F.slice(F.sort_array("tally"), 1, n)).alias(
        "place", "entry"
    )
    ranked = _with_word_counts(windows).select(*passthrough_cols, top_entries)
    return ranked.selectExpr(
        *passthrough_cols, "place + 1L AS rnk", "entry.word", "-entry.falling AS cnt"
    )


def _with_word_counts(windows: DataFrame) -> DataFrame:
    """Add `tally`, an array of distinct words with negated counts (`falling`) so that the most frequent sort first.

    Each window is a short array, so counts are computed within the row by sorting and run-length encoding it.
    """
    words, n_words = F.col("words"), F.size("words")

    def is_run_start(index: Column) -> Column:
        return ~F.get(words, index - 1).eqNullSafe(words[index])

    def build_count_entry(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get("starts", run_index + 1), n_words)
        return F.struct(
            (start - end).cast("bigint").alias("falling"), words[start].alias("word")
        )

    return (
        windows.withColumn("words", F.sort_array(words))
        .withColumn("starts", F.filter(F.sequence(F.lit(0), n_words - 1), is_run_start))
        .withColumn("tally", F.transform("starts", build_count_entry))
    )
