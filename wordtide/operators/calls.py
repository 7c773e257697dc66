"""RPC request handling, correlation with results from remote workers, and latency reporting."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_S, MICROS_PER_SECOND, interval_start
from wordtide.operators.joins import skew_join
from wordtide.operators.ordered import with_running_aggregates
from wordtide.storage import checkpointed

DEFAULT_TIME_LIMIT_S = 30
RESPONSE_SUFFIX = "!!!!"
OUTCOME_SCHEMA = (
    "request_id BIGINT, result_id BIGINT, outcome STRING, latency_us BIGINT"
)


def exclaim(arg: Column) -> Column:
    """Append four exclamation marks to `arg`, preserving nulls. Serves as the example request handler."""
    return F.concat(arg, F.lit(RESPONSE_SUFFIX))


def get_function_requests(
    requests: DataFrame, function_name: str, *columns: str
) -> DataFrame:
    """Return request_id and `columns` for the requests to `function_name`, with duplicates removed."""
    return (
        requests.where(F.col("function_name") == function_name)
        .select("request_id", *columns)
        .distinct()
    )


def answer(
    requests: DataFrame, handler: Callable[[Column], Column] = exclaim
) -> DataFrame:
    """Apply `handler` to each request's argument and return (request_id, result, reply_host, reply_port).

    `handler` may build any column expression, including a call to a pandas or Arrow UDF.
    """
    return requests.select(
        "request_id",
        handler(F.col("arg")).alias("result"),
        F.col("reply_to.host").alias("reply_host"),
        F.col("reply_to.port").alias("reply_port"),
    )


def correlate_requests(
    requests: DataFrame, results: DataFrame, timeout_s: int = DEFAULT_TIME_LIMIT_S
) -> DataFrame:
    """Join each request to its earliest result, adding latency_us and an outcome of 'answered', 'late' or 'unanswered'.

    Both sides are deduplicated to one row per request first, so heavy retries cannot skew the join.
    """
    earliest_results = (
        results.dropna(subset=["request_id", "ts"])
        .groupBy("request_id")
        .agg(F.min(F.struct("ts", "result_id", "reply_ref")).alias("reply"))
    )
    latency = F.unix_micros("reply.ts") - F.unix_micros("ts")
    outcome = F.when(F.col("reply").isNull(), "unanswered").when(
        latency > timeout_s * MICROS_PER_SECOND, "late"
    )
    return (
        requests.select("request_id", "ts", "function_name")
        .distinct()
        .join(earliest_results, "request_id", "left")
        .select(
            "request_id",
            "ts",
            "function_name",
            "reply.result_id",
            "reply.reply_ref",
            latency.alias("latency_us"),
            outcome.otherwise("answered").alias("outcome"),
        )
    )


def find_unmatched_results(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the distinct results that cannot be matched to any request, each with a `reason`."""
    request_ids = requests.select(
        "request_id", F.lit(True).alias("is_known")
    ).distinct()
    reason = (
        F.when(F.col("request_id").isNull(), "missing_request_id")
        .when(F.col("is_known").isNull(), "unknown_request")
        .when(F.col("ts").isNull(), "missing_ts")
    )
    joined = skew_join(
        results.distinct(), request_ids, ["request_id"], ["result_id"], like=results
    )
    return joined.select(*results.columns, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def match_within_time_limit(
    requests: DataFrame, results: DataFrame, timeout_s: int = DEFAULT_TIME_LIMIT_S
) -> DataFrame:
    """Match deduplicated, timestamped requests to the results that follow them within `timeout_s`.

    Returns a 'matched' or 'stray' row per result, with that result's `ts`, and a 'timed_out' row per
    unmatched request, with that request's `ts`.
    """
    request_times = requests.select("request_id", F.col("ts").alias("asked_at"))
    latency = F.unix_micros("ts") - F.unix_micros("asked_at")
    is_within_timeout = latency.between(0, timeout_s * MICROS_PER_SECOND)
    result_outcomes = skew_join(
        results, request_times, ["request_id"], ["result_id"]
    ).select(
        "ts",
        "request_id",
        "result_id",
        F.when(is_within_timeout, "matched").otherwise("stray").alias("outcome"),
        F.when(is_within_timeout, latency).alias("latency_us"),
    )
    matched_ids = (
        result_outcomes.where(F.col("outcome") == "matched")
        .select("request_id")
        .distinct()
    )
    unmatched_requests = requests.join(matched_ids, "request_id", "left_anti")
    timed_out = unmatched_requests.select(
        "ts", "request_id", F.lit("timed_out").alias("outcome")
    )
    return result_outcomes.unionByName(timed_out, allowMissingColumns=True)


def build_latency_report(correlated: DataFrame) -> DataFrame:
    """Return request counts by outcome and the exact p50, p99 and maximum latency for each function.

    Percentiles are computed from cumulative counts over each function's histogram, so the latencies of a
    high-volume function are never collected or sorted in a single partition.
    """
    latency = F.col("latency_us")
    count = F.col("count")
    outcome = F.col("outcome")
    # Wrap the name in a struct to make the join key null-safe.
    function_key = F.struct("function_name").alias("function")
    histogram = checkpointed(correlated.groupBy(function_key, latency, outcome).count())
    latency_counts = histogram.where(latency.isNotNull())
    totals = latency_counts.groupBy("function").agg(F.sum(count).alias("n_timed"))
    cumulative_counts = with_running_aggregates(
        latency_counts, ["function"], ["latency_us"], sums={"reached": count}
    )
    ranked = skew_join(
        cumulative_counts,
        totals,
        ["function"],
        ["latency_us"],
        "inner",
        like=latency_counts,
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("n_timed") * percent, latency)
        )

    return (
        ranked.unionByName(histogram.where(latency.isNull()), allowMissingColumns=True)
        .groupBy(F.col("function.function_name").alias("function_name"))
        .agg(
            F.sum(count).alias("n_requests"),
            F.sum(F.when(outcome == "late", count).otherwise(0)).alias("n_late"),
            F.sum(F.when(outcome == "unanswered", count).otherwise(0)).alias(
                "n_unanswered"
            ),
            percentile(50).alias("p50_us"),
            percentile(99).alias("p99_us"),
            F.max(latency).alias("max_us"),
        )
    )


def estimate_hourly_latency(correlated: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50 and p99 latency per function and hour, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = F.percentile_approx("latency_us", [0.5, 0.99], accuracy)
    return (
        correlated.where(F.col("latency_us").isNotNull())
        .groupBy("function_name", interval_start("ts", HOUR_S).alias("hour_s"))
        .agg(
            F.count("*").alias("n_latencies"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p99_us"),
        )
    )
