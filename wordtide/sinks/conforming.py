"""Append to catalog tables with schema enforcement."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from wordtide.operators.conform import fitting_rows, misfits
from wordtide.sinks.batch_log import BatchLog
from wordtide.storage import Location, generate_unique_name

# File-based catalog tables do not preserve NOT NULL constraints, so required columns are listed in this table property.
REQUIRED_COLUMNS_PROPERTY = "required.columns"


def create_table(folder: Location, name: str, schema: str) -> None:
    """Create an external Parquet table, recording the NOT NULL constraints of `schema` in a table property."""
    required_columns = ",".join(
        field.name for field in StructType.fromDDL(schema) if not field.nullable
    )
    folder.make_folder()
    folder.spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {folder.sql_literal()} "
        f"TBLPROPERTIES ('{REQUIRED_COLUMNS_PROPERTY}' = '{required_columns}')"
    )


def get_catalog_schema(spark: SparkSession, table: str) -> StructType:
    """Return a catalog table's schema, including the string length and NOT NULL constraints that a scan omits."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    required_columns = properties.get(REQUIRED_COLUMNS_PROPERTY, "").split(",")
    fields = []
    for field, column_info in zip(
        spark.table(table).schema, spark.sql(f"DESCRIBE TABLE {table}").collect()
    ):
        is_nullable = field.nullable and field.name not in required_columns
        fields.append(
            StructField(
                field.name, DataType.fromDDL(column_info.data_type), is_nullable
            )
        )
    return StructType(fields)


def append_conforming(
    df: DataFrame, table: str, quarantine: BatchLog, load_id: int
) -> StructType:
    """Append schema-conforming records to the file-based `table` and raw invalid records to `quarantine`.

    Both writes are idempotent per `load_id`: files are staged and then moved into place, and their folder
    remains as a commit marker. Returns the table's schema.
    """
    spark = df.sparkSession
    target_schema = get_catalog_schema(df.sparkSession, table)
    quarantine.append(misfits(df, target_schema), load_id)
    table_metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )
    table_dir = Location(spark, table_metadata["location"])
    commit_dir = table_dir / f"_loads/{load_id}"
    if not commit_dir.exists():
        staging_dir = (table_dir / "_loads").new_child("draft-")
        staging_table = f"draft_{generate_unique_name()}"
        spark.sql(
            f"CREATE TABLE {staging_table} LIKE {table} LOCATION {staging_dir.sql_literal()}"
        )
        fitting_rows(df, target_schema).write.insertInto(staging_table)
        # The staging table is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE {staging_table}")
        staging_dir.move_to(commit_dir)
    _move_contents(commit_dir, table_dir)
    if "partition_columns" in table_metadata:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return target_schema


def _move_contents(source: Location, target: Location) -> None:
    for name in source.names():
        if (target / name).exists():
            _move_contents(source / name, target / name)
        else:
            (source / name).move_to(target / name)
