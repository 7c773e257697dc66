"""Tests that results are unchanged when shuffle output is lost mid-query, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from tests.compare import collect_sorted_rows
from wordtide.llm import queries


@contextmanager
def losing_shuffle_output(spark, pause_s=0.5):
    """Unregister all shuffle output as jobs start, at most once per job. Yield the set of affected job IDs."""
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(new_job_ids)
                stop_event.wait(pause_s)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query",
    [queries.document_shards, queries.packed_documents, queries.near_copy_components],
)
def test_assignments_are_deterministic_after_shuffle_recomputation(
    spark, small_data, query
):
    expected = collect_sorted_rows(query(spark, small_data))
    with losing_shuffle_output(spark) as affected_job_ids:
        assert collect_sorted_rows(query(spark, small_data)) == expected
    assert affected_job_ids
