"""Read and write JSON archives of raw records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, left, length, lit, struct, to_json
from pyspark.sql.types import StructType

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_archive(records: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 JSON Lines files, preserving null fields."""
    records.write.json(path, mode="overwrite", ignoreNullFields=False)


def json_line(*columns: str, **json_fields: Column) -> Column:
    """Build a JSON object from one or more `columns` and the already serialised `json_fields`."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": _TIMESTAMP_FORMAT,
    }
    base_json = to_json(struct(*columns), options)
    fragments = (concat(lit(f',"{name}":'), text) for name, text in json_fields.items())
    return concat(left(base_json, length(base_json) - 1), *fragments, lit("}"))


def write_json_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single column of JSON strings verbatim, one per line."""
    lines.write.mode(mode).text(path)


def read_archive(
    spark: SparkSession,
    path: str,
    schema: str,
    as_arrays: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read a JSON archive. Objects declared as strings in `schema` are kept as JSON text.

    With `as_arrays`, each file is one JSON array instead of JSON Lines. If `strict` is false,
    fields that do not match their declared type become null instead of raising an error.
    """
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.json(
        path, StructType.fromDDL(schema), multiLine=as_arrays, mode=mode
    )
