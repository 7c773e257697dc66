"""Tests that user-defined window functions receive complete windows without shuffling each row once per window."""

import random
from tempfile import SpooledTemporaryFile

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.samples import at, create_df
from wordtide.operators import window_functions
from wordtide.operators.sliding import SlidingWindow
from wordtide.operators.window_functions import (
    STRETCH_COLUMNS,
    apply_window_function,
    longest_unrepeated_stretch,
)
from wordtide.session import overridden


def count_shuffled_rows(plan):
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_overlapping_windows_share_shuffled_rows(spark):
    events_df = spark.range(6000).selectExpr(
        "id AS seq", "timestamp_seconds(id) AS ts", "string(id % 7) AS word"
    )
    with overridden(spark, "spark.sql.adaptive.enabled", False):
        result_df = apply_window_function(
            events_df, SlidingWindow(), longest_unrepeated_stretch, STRETCH_COLUMNS
        )
        assert sum(row.n_rows for row in result_df.collect()) == 5 * 6000
        assert (
            6000
            <= count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
            <= 8000
        )


@pytest.mark.parametrize(
    "window", [SlidingWindow(), SlidingWindow(7, 7), SlidingWindow(90, 3)]
)
def test_window_function_receives_all_rows_and_columns_in_arrival_order(spark, window):
    def enumerate_rows(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for position, row in enumerate(rows):
            yield position, " ".join(row), row["seq"], row["feed"], row["window_end_s"]

    rng = random.Random(3)
    seconds = [rng.randrange(-300, 300) for _ in range(150)] + [-120, 0, 119, 120, 5000]
    events = [
        (seq, at(second), f"f{seq}", None) for seq, second in enumerate(seconds)
    ] + [(-1, None, "untimed", "aa")]
    rng.shuffle(events)
    expected = [
        (end, position, "seq ts feed word window_end_s", seq, f"f{seq}", end)
        for end in range(-420, 5200, window.slide_s)
        for position, seq in enumerate(
            seq
            for seq, second in enumerate(seconds)
            if end - window.length_s <= second < end
        )
    ]
    output_schema = (
        "place BIGINT, names STRING, seq BIGINT, feed STRING, seen_end_s BIGINT"
    )
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert (
            collect_sorted_rows(
                apply_window_function(
                    create_df(spark, "word_events", events),
                    window,
                    enumerate_rows,
                    output_schema,
                )
            )
            == expected
        )


def test_windows_exceeding_memory_limit_are_complete(spark):
    def sum_word_bytes(batches):
        yield (
            sum(len(word.as_buffer()) for batch in batches for word in batch["word"]),
        )

    n_rows = (window_functions._SERIES_BYTES_IN_MEMORY >> 16) + 100
    events_df = spark.range(n_rows).selectExpr(
        "id AS seq", "timestamp_seconds(id % 10) AS ts", "space(65536) AS word"
    )
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        actual = collect_sorted_rows(
            apply_window_function(
                events_df, SlidingWindow(), sum_word_bytes, "n_bytes BIGINT"
            )
        )
    assert actual == [(end, n_rows << 16) for end in range(10, 60, 10)]


@pytest.mark.parametrize("n_words, needs_disk", [(10, False), (20_000, True)])
def test_series_spills_to_disk_only_if_compressed_size_exceeds_limit(
    monkeypatch, n_words, needs_disk
):
    spilled_files = []

    class RecordingFile(SpooledTemporaryFile):
        def rollover(self):
            spilled_files.append(self)
            super().rollover()

    monkeypatch.setattr(window_functions, "SpooledTemporaryFile", RecordingFile)
    monkeypatch.setattr(window_functions, "_SERIES_BYTES_IN_MEMORY", 200_000)
    rng = random.Random(5)
    # Use random hex strings as synthetic words.
    words = [rng.randbytes(16).hex() for _ in range(n_words)]
    rows = [
        {"seq": seq, "word": words[seq % n_words], "window_end_s": 0}
        for seq in range(20_000)
    ]
    panes = [seq // 5000 * 10 for seq in range(len(rows))]
    series = pa.Table.from_pylist(rows).append_column(
        window_functions._PANE, pa.array(panes)
    )
    assert series.nbytes > 5 * window_functions._SERIES_BYTES_IN_MEMORY

    windows = window_functions._iter_series_windows(
        iter(series.to_batches(3000)), range(0, 120, 10), 40
    )
    actual = {
        end: [row for batch in batches for row in batch.to_pylist()]
        for end, batches in windows
    }
    assert actual == {
        end: [
            {**row, "window_end_s": end}
            for row, pane in zip(rows, panes)
            if end - 40 <= pane <= end
        ]
        for end in range(0, 80, 10)
    }
    assert bool(spilled_files) == needs_disk
