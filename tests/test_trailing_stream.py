"""Tests that streaming trailing counts scan each batch only a few times and stay exact at block boundaries."""

import random

import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.samples import at, create_df
from tests.work import ReadCounter
from wordtide.streaming import windows
from wordtide.streaming.windows import TrailingCountsJob


@pytest.mark.usefixtures("as_if_large")
def test_only_block_boundary_rows_are_rescanned(spark, folder, monkeypatch):
    n_rows = 20_000
    batch_reads = ReadCounter(spark)
    checkpoint_reads = ReadCounter(spark)
    events_df = spark.range(n_rows).selectExpr(
        "id AS seq", "timestamp_seconds(3 * id) AS ts", "STRING(id % 2) AS word"
    )
    monkeypatch.setattr(
        windows, "checkpointed_for_now", checkpoint_reads.checkpointed_for_now
    )
    job = TrailingCountsJob(spark, folder.path)
    job.process(batch_reads.watch(job.prepare(events_df)), 0)
    assert collect_sorted_rows(job.result()) == [
        (seq, str(seq % 2), 1 + (seq > 1)) for seq in range(n_rows)
    ]
    assert n_rows <= batch_reads.n_rows <= 4 * n_rows
    assert n_rows <= checkpoint_reads.n_rows < 3 * n_rows


def test_late_duplicate_and_null_rows_are_handled_consistently_across_blocks_and_batches(
    spark, folder
):
    random_choice = random.Random(0).choice
    delays_s = [0, 0, 0, 1, 9, 10, 99, 100, 101, 109, 110]
    words = ["hot"] * 8 + ["", "Hot", None]
    events = [
        (
            seq,
            seq - 700 - random_choice(delays_s),
            random_choice([*words, f"w{seq % 30}"]),
        )
        for seq in range(6000)
    ]
    events = sorted(events + events[::50], key=lambda event: event[0])

    accepted_times, expected = {}, []
    for seq, event_s, word in events:
        if (
            word is not None
            and event_s >= max(accepted_times.get(word, [event_s])) - 100
        ):
            accepted_times.setdefault(word, []).append(event_s)
            expected.append(
                (
                    seq,
                    word,
                    sum(
                        event_s - 10 < other_s <= event_s
                        for other_s in accepted_times[word]
                    ),
                )
            )

    job = TrailingCountsJob(spark, folder.path)
    for batch_id, seqs in enumerate([range(5000), range(0), range(5000, 6000)]):
        rows = [
            (seq, at(event_s), None, word)
            for seq, event_s, word in events
            if seq in seqs
        ]
        job.process(
            job.prepare(
                create_df(spark, "word_events", [*rows, (-1, None, None, "hot")])
            ),
            batch_id,
        )
    assert collect_sorted_rows(job.result()) == sort_rows(expected)
    expected_state = [
        (word, event_s)
        for word, times in accepted_times.items()
        for event_s in times
        if max(times) - event_s < 110
    ]
    assert collect_sorted_rows(
        job.recent.read().selectExpr("word", "at_us div 1000000")
    ) == sort_rows(expected_state)
