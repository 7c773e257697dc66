"""Test that running counts match the word log and rescan it only after external writes."""

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from wordtide.sinks.word_log import RunningCounts, WordLog, open_embedded_database


@pytest.fixture
def log(spark):
    return WordLog(spark, open_embedded_database(spark))


def counts(spark, **word_counts):
    return spark.createDataFrame(
        pa.table({"word": list(word_counts), "cnt": list(word_counts.values())})
    )


def test_append_is_idempotent_and_does_not_rescan_log(spark, log, folder, monkeypatch):
    log.append(counts(spark, aa=5), "earlier")
    RunningCounts(log, folder, "job").append(counts(spark, aa=1, bb=2), 0)
    with monkeypatch.context() as patch:
        patch.setattr(WordLog, "counts", lambda _: pytest.fail("the log was scanned"))
        restarted = RunningCounts(log, folder, "job")
        restarted.append(counts(spark, aa=1, bb=2), 0)
        restarted.append(counts(spark, bb=1, **{"x" * 256: 1}), 1)
        actual = collect_sorted_rows(restarted.read())
    assert actual == collect_sorted_rows(log.counts()) == [("aa", 6), ("bb", 3)]


def test_reconciles_external_loads_and_batch_replayed_after_read(spark, log, folder):
    running_counts = RunningCounts(log, folder, "job")
    log.append(counts(spark, aa=1), "job-0")
    assert collect_sorted_rows(running_counts.read()) == [("aa", 1)]
    running_counts.append(counts(spark, aa=1), 0)
    log.append(counts(spark, bb=2), "another")
    assert collect_sorted_rows(running_counts.read()) == [("aa", 1), ("bb", 2)]
