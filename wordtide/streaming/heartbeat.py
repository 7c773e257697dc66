"""Numbered processing-time ticks that keep firing while the stream is idle."""

import time
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordtide.operators.ticks import DEFAULT_PERIOD_S
from wordtide.session import limit_state_partitions

SCHEMA = "feed STRING, period_s INT, num BIGINT, tick_ms BIGINT, n_rows BIGINT"
_STATE_SCHEMA = "period_s INT, num BIGINT, last_tick_ms BIGINT, n_rows BIGINT"


def build_heartbeat_stream(
    sentences: DataFrame, settings: DataFrame, default_s: int = DEFAULT_PERIOD_S
) -> DataFrame:
    """Return a stream of ticks per feed, each with the number of rows received since the previous tick.

    Both inputs are streaming DataFrames. A feed's timer starts with its first row or setting, and a positive
    setting overrides `default_s` from then on. Ticks missed during downtime are backfilled on restart.
    """

    def emit_ticks(
        key: tuple, updates: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        period_s, tick_num, last_tick_ms, n_rows = (
            state.get if state.exists else (default_s, 0, now_ms, 0)
        )
        due_ticks = []
        while last_tick_ms + period_s * 1000 <= now_ms:
            tick_num = tick_num + 1
            last_tick_ms = last_tick_ms + period_s * 1000
            due_ticks.append((key[0], period_s, tick_num, last_tick_ms, n_rows))
            n_rows = 0
        for update in () if state.hasTimedOut else updates:
            n_rows += int(update["n_rows"].sum())
            period_s = int(update["period_s"].max()) or period_s
        state.update((period_s, tick_num, last_tick_ms, n_rows))
        state.setTimeoutDuration(max(1, last_tick_ms + period_s * 1000 - now_ms - 1))
        if due_ticks:
            yield pd.DataFrame(
                due_ticks, columns=["feed", "period_s", "num", "tick_ms", "n_rows"]
            )

    row_counts = (
        sentences.select("feed")
        .dropna()
        .mapInArrow(_count_per_feed, "feed STRING, n_rows BIGINT")
    )
    periods = settings.select(
        "feed", F.greatest("period_s", F.lit(0)).alias("period_s")
    )
    # After a restart, Spark checks timeouts only once a source advances. This source always does, and adds no rows.
    clock = (
        sentences.sparkSession.readStream.format("rate")
        .load()
        .where("value < 0")
        .selectExpr("value AS n_rows")
    )
    return (
        row_counts.unionByName(periods, allowMissingColumns=True)
        .unionByName(clock, allowMissingColumns=True)
        .fillna(0)
        .groupBy("feed")
        .applyInPandasWithState(
            emit_ticks,
            SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )


def start_heartbeats(ticks: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append the output of `build_heartbeat_stream` to a Parquet table, checking the timers once a second."""
    writer = ticks.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    )
    with limit_state_partitions(ticks.sparkSession):
        return writer.trigger(processingTime="1 second").start(output)


def read_heartbeats(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(output)


def read_pending_ticks(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each feed's next tick and its row count so far, as of the checkpoint's last batch."""
    timers = (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("key.feed", "value.groupState.*")
    )
    due_ms = F.col("last_tick_ms") + F.col("period_s").cast("bigint") * 1000
    return timers.select(
        "feed",
        "period_s",
        (F.col("num") + 1).alias("num"),
        due_ms.alias("tick_ms"),
        "n_rows",
    )


def stop_after(query: StreamingQuery, duration_s: float) -> None:
    """Stop a query once it completes a batch that started more than `duration_s` after its first batch ended."""
    deadline = None
    try:
        while not query.awaitTermination(0.1):
            if progress := query.lastProgress:
                deadline = deadline or time.time() + duration_s
                if datetime.fromisoformat(progress.timestamp).timestamp() > deadline:
                    return
    finally:
        query.stop()


def _count_per_feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate before the shuffle, so a hot feed's timer receives a few counts instead of all its rows."""
    for batch in batches:
        yield pa.record_batch(
            batch["feed"].value_counts().flatten(), ["feed", "n_rows"]
        )
