"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.arrays import slices_by_size
from wordtide.session import overridden
from wordtide.storage import checkpointed, generate_unique_name

MAX_KEY_FILTER_WORDS = 1 << 21
_KEYS_PER_FILTER_WORD = 4


def sanitize_text(name: str) -> Column:
    """Return text column `name`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name)), F.lit(""))


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` using `checkpointed` and release its shuffle files as soon as it is written."""
    with overridden(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        return checkpointed(rows)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so the class need not be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sliced_udf(
    function: Callable[..., pa.Array],
    return_type: str,
    size_of: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` on batch slices bounded by the size of the first argument."""

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_size(
                size_of(columns[0]).fill_null(0).to_numpy()
            ):
                yield function(*[column[row_slice] for column in columns])

    return F.arrow_udf(apply_in_slices, return_type)


def struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_col = f"_{generate_unique_name()}"
    df = rows.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the given helper columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unwrap_rows(rows: DataFrame, *names: str) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and add the named helper columns, replacing any of the same name."""
    original_fields = [
        field
        for field in rows.schema["row"].dataType.names
        if field.lower() not in names
    ]
    return rows.select(
        *[F.col("row")[field].alias(field) for field in original_fields], *names
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in the single column of `keys` and definite non-matches.

    Neither output is shuffled. The Bloom filter is broadcast as a table of at most `MAX_KEY_FILTER_WORDS`
    64-bit words; saturation only adds false positives to the first output. `keys` is read more than
    once, so it should be cheap to compute.
    """
    n_words = min(keys.count() // _KEYS_PER_FILTER_WORD + 1, MAX_KEY_FILTER_WORDS)

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        positions = [
            F.pmod(F.shiftright(hashed, shift), F.lit(64)).cast("int")
            for shift in (0, 6)
        ]
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        )
        return F.pmod(F.shiftright(hashed, 12), F.lit(n_words)), first_bit.bitwiseOR(
            second_bit
        )

    word_index, mask = get_word_and_mask(keys[0])
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_index, mask = get_word_and_mask(key)
    probed = wrap_rows(rows, word=word_index, mask=mask).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    is_candidate = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return unwrap_rows(probed.filter(is_candidate)), unwrap_rows(
        probed.filter(~is_candidate)
    )


def anti_join_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Perform an exact, null-safe anti join, using a Bloom filter to shuffle only candidate matches."""
    candidates, unmatched = split_by_bloom_filter(rows, key, keys)
    false_positives = wrap_rows(candidates, key=key).join(
        keys.toDF("listed"), F.col("key").eqNullSafe(F.col("listed")), "left_anti"
    )
    return unmatched.union(unwrap_rows(false_positives))


def sample_keys(keys: DataFrame, per_group: Column | int) -> DataFrame:
    """Sample up to `per_group` distinct (`group`, `key`) rows per group by hash. Assumes few groups.

    Each group is first downsampled to slightly above its quota, which bounds the rows that one task ranks.
    """
    hash_fraction = F.pmod(F.xxhash64("key", "group"), F.lit(1 << 52)) / (1 << 52)
    downsampled = keys.join(F.broadcast(keys.groupBy("group").count()), "group").filter(
        hash_fraction * F.col("count") <= 1.25 * per_group + 50
    )
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy(hash_fraction, "key")
    )
    ranked = (
        downsampled.select("group", "key").distinct().withColumn("place", row_number)
    )
    return ranked.filter(F.col("place") <= per_group).drop("place")
