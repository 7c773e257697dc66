"""SparkSession defaults and helpers for partition sizing and caching."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A streaming job reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BYTES_PER_TASK = 16 << 20
_ROWS_PER_TASK = 1_000_000
# Spark estimates the size of an input without statistics at exabytes.
_UNKNOWN_BYTES = 1 << 56
_MAX_SMALL_STATE_STORES = 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. All jobs also work with a caller-provided session."""
    builder = SparkSession.builder.appName("wordtide").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for large shuffles: the configured value, but at least the default parallelism."""
    return max(int(spark.conf.get(_SHUFFLE_PARTITIONS)), parallelism(spark))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total input size of `rows` in bytes from plan statistics, without running a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).computeStats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is within the session's broadcast join threshold."""
    return (
        get_input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_for_work(
    rows: DataFrame, *keys: Column | str, fan_out: int = 1, n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys` before a transformation that is expensive relative to its input size.

    AQE coalesces partitions by byte size and would run such a transformation in too few tasks. This uses
    at least one partition per core, scaling up to the full shuffle partition count for large inputs.
    `fan_out`, the number of output rows per input row, multiplies the size-based partition count.

    File sizes underestimate highly compressed tables. If given, `n_rows` determines the partition count
    instead, regardless of the shuffle setting, so rows per task stay constant as the input grows.
    """
    spark = rows.sparkSession
    if n_rows is not None:
        n_partitions = fan_out * n_rows // _ROWS_PER_TASK
    elif (n_bytes := get_input_bytes(rows)) < _UNKNOWN_BYTES:
        n_partitions = min(
            fan_out * n_bytes // _BYTES_PER_TASK, fan_out * shuffle_width(spark)
        )
    else:
        n_partitions = shuffle_width(spark)
    return rows.repartition(max(n_partitions, parallelism(spark)), *keys)


def repartition_for_write(rows: DataFrame, partition: str) -> DataFrame:
    """Repartition for a partitioned write: small partitions get one file and large ones are split across tasks.

    The rebalance hint does this, but would run a small write in a single task, so small inputs are
    repartitioned explicitly.
    """
    return (
        repartition_for_work(rows, partition)
        if is_broadcastable(rows)
        else rows.hint("rebalance", partition)
    )


@contextmanager
def overridden(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap shuffle partitions for streaming queries started in this context. Intended for queries with small state.

    Each partition has a state store that every micro-batch must load and commit, even if it is empty.
    """
    return overridden(
        spark, _SHUFFLE_PARTITIONS, min(parallelism(spark), _MAX_SMALL_STATE_STORES)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist it on exit. A DataFrame that is already cached is left unchanged."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce partitions, or even a tiny micro-batch would be cached with the full shuffle partition count.
    with overridden(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        True,
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
