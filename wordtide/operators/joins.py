"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.numbers import hash_bucket, integer_divide
from wordtide.operators.ordered import with_running_aggregates
from wordtide.session import is_broadcastable, shuffle_width

# Any key beyond this limit holds less than 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000
_SAMPLE_ONE_IN = 64
_SAMPLED_ROWS_PER_SHARD = 4


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `lookup_df` to `df`, salting the hot keys of `df` to spread them across tasks.

    Spark broadcasts `lookup_df` if it is within the broadcast threshold. Otherwise, rows with a hot key are
    salted by their `salt_by` columns, which should distinguish them, and the matching lookup rows are
    replicated for every salt. Hot keys are detected in a sample of `df`, or of `like` if a cheaper DataFrame
    has the same columns and key distribution. Sampling affects only partitioning; the result equals a
    plain inner, left, semi or anti join.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    key_hash = F.xxhash64(*on)
    n_shards = F.least(
        integer_divide(F.col("count"), _SAMPLED_ROWS_PER_SHARD),
        F.lit(shuffle_width(df.sparkSession)),
    )
    hot_keys = (
        (df if like is None else like)
        .filter(F.pmod(F.hash(*salt_by, *on), F.lit(_SAMPLE_ONE_IN)) == 0)
        .groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(n_shards > 1)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", n_shards.alias("_shards"))
    )
    n_salts = F.coalesce("_shards", F.lit(1))
    row_salt = hash_bucket(n_salts, *salt_by)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left, right = (
        side.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left").select(
            *side.columns, salt.alias("_salt")
        )
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def as_of_join(
    df: DataFrame, versions: DataFrame, on: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add a `version` struct to each row: the latest version of its key at or before its time, or null.

    Both sides must have the `on` columns and a non-null integer `time_col`. The struct holds `time_col`
    and the remaining columns of `versions`; ties on time are resolved by the greatest values. `id_col`
    is an integer column of `df` that distinguishes rows with the same key and time.
    To avoid a range join, both sides are unioned into one timeline and scanned in blocks.
    """
    value_cols = [name for name in versions.columns if name not in (*on, time_col)]
    version_structs = versions.select(
        *on, time_col, F.struct(time_col, *value_cols).alias("version")
    )
    timeline = df.withColumns(
        {"_is_probe": F.lit(1), "_id": F.col(id_col)}
    ).unionByName(
        version_structs.withColumns(
            {"_is_probe": F.lit(0), "_id": F.xxhash64("version")}
        ),
        allowMissingColumns=True,
    )
    filled = with_running_aggregates(
        timeline,
        on,
        [time_col, "_is_probe", "_id"],
        maxima={"_latest": F.col("version")},
    )
    return filled.filter(F.col("_is_probe") == 1).select(
        *df.columns, F.col("_latest").alias("version")
    )
