"""Type conversion, validation and aggregation of person records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.numbers import parse_integer


def with_numeric_age(records: DataFrame) -> DataFrame:
    """Parse `age` as an integer, setting invalid values to null."""
    return records.withColumn("age", parse_integer(F.col("age")))


def classify_record() -> Column:
    """Classify a raw record as 'missing_id' or 'bad_age' if it fails validation, otherwise 'loaded'."""
    return (
        F.when(F.col("id").isNull(), "missing_id")
        .when(parse_integer(F.col("age")).isNull(), "bad_age")
        .otherwise("loaded")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each id, ordered by ts and then seq. A null ts counts as earliest."""
    value_cols = [name for name in records.columns if name not in ("id", "ts", "seq")]
    return (
        records.groupBy("id")
        .agg(F.max(F.struct("ts", "seq", *value_cols)).alias("latest"))
        .select("id", "latest.*")
    )


def summarize_people(table: DataFrame, age: int) -> DataFrame:
    """Return n_records, n_names and n_sexes per id for the given age, reading only that partition."""
    # Grouping by id directly would make Spark scan with one task per bucket, regardless of partition size.
    variants = (
        table.filter(F.col("age") == age)
        .groupBy(F.struct("id", "name", "sex").alias("variant"))
        .count()
    )
    return (
        variants.select("variant.*", "count")
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_records"),
            F.count_distinct("name").alias("n_names"),
            F.count_distinct("sex").alias("n_sexes"),
        )
    )


def build_age_sex_report(records: DataFrame) -> DataFrame:
    """Roll up counts by age and sex, by age alone and overall, as (grain, age, sex, n_records, n_ids)."""
    person_counts = with_numeric_age(records).groupBy("age", "sex", "id").count()

    def compute_subtotal(grain: str, *keys: str) -> DataFrame:
        totals = person_counts.groupBy(*keys).agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_records"),
            F.count_distinct("id").alias("n_ids"),
        )
        return totals.select(F.lit(grain).alias("grain"), "*")

    return (
        compute_subtotal("age_sex", "age", "sex")
        .unionByName(compute_subtotal("age", "age"), allowMissingColumns=True)
        .unionByName(compute_subtotal("all"), allowMissingColumns=True)
    )
