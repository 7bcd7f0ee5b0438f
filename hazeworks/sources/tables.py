"""Read declared tables from a data folder, and individual extracts from Parquet or CSV."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from hazeworks.functions.numbers import parse_whole_number
from hazeworks.functions.text import missing_to_null
from hazeworks.operators.ordering import assign_row_numbers
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, Table
from hazeworks.sources.csv import PLACE, is_csv, read_csv
from hazeworks.sources.files import SharedPath
from hazeworks.sources.warehouse import Warehouse


def table_path(folder: str, table: Table | str, file_format: str = "parquet") -> str:
    """Return the path of a table's file or directory within a data folder."""
    return f"{folder}/{table if isinstance(table, str) else table.name}.{file_format}"


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables using their declared schemas.

    `folder` either contains `<name>.parquet` datasets or is a warehouse root, in which case all
    tables are read from the same snapshot.
    """
    snapshot = Warehouse(spark, folder).snapshot()
    return [
        (
            snapshot.read(table)
            if snapshot.has(table)
            else read_parquet(spark, table_path(folder, table), table)
        )
        for table in tables
    ]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_tables(spark, folder, table)[0]


def read_star_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the daily fact table and the station dimension."""
    return read_tables(spark, folder, MEASUREMENTS, LOCATIONS)


def write_table(df: DataFrame, folder: str, table: Table | str) -> DataFrame:
    """Overwrite a table in a data folder and return a DataFrame over the written files."""
    path = table_path(folder, table)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    _require_input_exists(spark, path, table)
    return spark.read.schema(table.ddl).parquet(path)


def read_extract(
    spark: SparkSession, path: str, table: Table, required: Collection[str] = ()
) -> DataFrame:
    """Read an extract that may lack optional columns, as CSV if `path` ends in `.csv`.

    Columns are matched by name and cast to their declared types; missing columns are not added.
    The exception is a declared `line_no`, which is generated from file row order if missing.
    """
    _require_input_exists(spark, path, table)
    df = read_csv(spark, path) if is_csv(path) else spark.read.parquet(path)
    if missing_columns := [name for name in required if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    typed_columns = [
        (
            _cast_field(name, data_type) if is_csv(path) else col(name).cast(data_type)
        ).alias(name)
        for name, data_type in table.columns.items()
        if name in df.columns
    ]
    if "line_no" in df.columns or "line_no" not in table.columns:
        return df.select(*typed_columns)
    parquet_position = struct("_metadata.file_path", "_metadata.row_index").alias(PLACE)
    positioned_df = df.select(
        *typed_columns, PLACE if is_csv(path) else parquet_position
    )
    return assign_row_numbers(positioned_df, [PLACE], "line_no").rows.drop(PLACE)


def read_page_files(
    spark: SparkSession, root: str, table: Table, page_limit: int
) -> DataFrame:
    """Read API responses, one per JSON file, and conform them to the page table's schema.

    Request parameters come from the partition path: `fetch_id=7/sensor_id=42/page=1/reply.json`.
    """
    _require_input_exists(spark, root, table)
    responses = spark.read.text(root, wholetext=True).withColumns(
        {
            "body": col("value"),
            "status": lit(200),
            "page_limit": lit(page_limit),
            "fetched_at": col("_metadata.file_modification_time"),
            "file": col("_metadata.file_path"),
        }
    )
    return table.conform(
        assign_row_numbers(
            responses, ["fetch_id", "fetched_at", "file"], "response_id"
        ).rows
    )


def _require_input_exists(spark: SparkSession, path: str, table: Table) -> None:
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"The input {table.name} is missing: {path}")


def _cast_field(name: str, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        return parse_whole_number(name, data_type)
    return missing_to_null(col(name)).try_cast(data_type)
