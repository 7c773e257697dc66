"""Streaming jobs that respond to requests and correlate requests with their results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import calls
from wordtide.sinks.batch_log import BatchLog
from wordtide.sinks.keyed import DEFAULT_BLOCK_S, TimeKeyedTable
from wordtide.sources.tables import stream_records
from wordtide.streaming.job import Source, StreamJob
from wordtide.streaming.seen import SeenIds

DEFAULT_FUNCTION = "test"


class RequestResponseJob(StreamJob):
    """Appends one result to `responses` for each request to `function_name`, with the caller's reply address."""

    input_table = "call_requests"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        function_name: str = DEFAULT_FUNCTION,
        handler: Callable[[Column], Column] = calls.exclaim,
    ):
        super().__init__(spark, output)
        self.function_name = function_name
        self.function = handler
        schema = "request_id BIGINT, result STRING, reply_host STRING, reply_port INT"
        self.responses = BatchLog(self.output / "responses", schema)
        self.answered = SeenIds(self.output / "answered", "request_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("function_name") == self.function_name).drop("ts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.responses.has(batch_id):
            requests_df = calls.get_function_requests(
                batch_df, self.function_name, "arg", "reply_to"
            )
            self.responses.append(
                calls.answer(self.answered.unseen(requests_df), self.function), batch_id
            )
        self.answered.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.responses.read()


class ResponseCorrelationJob(StreamJob):
    """Maintains `outcomes`: results 'matched' within `limit_s`, unmatched ('stray') results and 'timed_out' requests.

    The job's source is the request stream and `results` is the second stream. Both are stored by event time.
    Each batch recomputes all outcomes within `limit_s` of its rows, so a late-arriving request or result turns
    a 'stray' or 'timed_out' row into a match, whereas a watermarked join would have dropped it.
    """

    input_table = "call_requests"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        results: Source,
        limit_s: int = calls.DEFAULT_TIME_LIMIT_S,
        block_s: int = DEFAULT_BLOCK_S,
    ):
        super().__init__(spark, output)
        self.results = (
            results
            if isinstance(results, DataFrame)
            else stream_records(spark, results, "call_results")
        )
        self.limit_s = limit_s
        # Requests are stored with a null result_id.
        schema = "at_s BIGINT, ts TIMESTAMP, request_id BIGINT, result_id BIGINT"
        self.arrivals = TimeKeyedTable(
            self.output / "arrivals", schema, ["at_s"], block_s
        )
        schema = f"at_s BIGINT, {calls.OUTCOME_SCHEMA}"
        self.outcomes = TimeKeyedTable(
            self.output / "outcomes", schema, ["at_s"], block_s
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events = stream_df.select("ts", "request_id").unionByName(
            self.results.select("ts", "request_id", "result_id"),
            allowMissingColumns=True,
        )
        return events.filter(F.col("ts").isNotNull()).withColumn(
            "at_s", F.unix_seconds("ts")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.outcomes.has(batch_id):
            return
        self.arrivals.merge(
            batch_df.distinct(),
            lambda existing, new: existing.unionByName(new).distinct(),
            batch_id,
        )
        time_range = self.arrivals.extent(batch_df).widen(self.limit_s, self.limit_s)
        events = self.arrivals.within(time_range.widen(self.limit_s, self.limit_s))
        is_request = F.col("result_id").isNull()
        outcomes = calls.match_within_time_limit(
            events.filter(is_request), events.filter(~is_request), self.limit_s
        )
        self.outcomes.replace_within(
            time_range,
            outcomes.withColumn("at_s", F.unix_seconds("ts")).drop("ts"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.outcomes.read().drop("at_s")
