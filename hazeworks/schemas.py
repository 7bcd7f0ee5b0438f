"""Schema definitions for every dataset shared between jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A dataset's name, schema and warehouse storage layout.

    `dated_by` is a SQL expression for the non-null partition date. If the table has a `key`, the
    expression uses only key columns, so an update goes to the partition of the row it replaces.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to this schema by name, adding missing columns as null and dropping extras."""
        input_columns = set(df.columns)
        source_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(1).drop("id")).limit(0)


def _define_page_table(name: str, **request_columns: str) -> Table:
    return Table(
        name,
        {
            "response_id": "bigint",
            "fetch_id": "bigint",
            **request_columns,
            "page": "int",
            "page_limit": "int",
            "status": "int",
            "fetched_at": "timestamp",
            "body": "string",
        },
    )


# Raw responses from the paginated API, one row per attempt.
LOCATION_PAGES = _define_page_table("location_pages")
SENSOR_PAGES = _define_page_table("sensor_pages", location_id="bigint")
MEASUREMENT_PAGES = _define_page_table("measurement_pages", sensor_id="bigint")

# Flat extracts. Numbers and timestamps are stored as strings because they may be malformed.
LOCATIONS_RAW = Table(
    "locations_raw",
    {
        "line_no": "bigint",
        "location_id": "bigint",
        "location_name": "string",
        "locality": "string",
        "timezone": "string",
        "country_code": "string",
        "country_name": "string",
        "latitude": "string",
        "longitude": "string",
        "provider_id": "bigint",
        "provider_name": "string",
        "is_mobile": "boolean",
        "is_monitor": "boolean",
        "datetime_first": "string",
        "datetime_last": "string",
        "sensor_ids": "string",
        "parameters": "string",
        "state": "string",
    },
)
MEASUREMENTS_RAW = Table(
    "measurements_raw",
    {
        "sensor_id": "bigint",
        "parameter": "string",
        "units": "string",
        "value": "string",
        "datetime_utc": "string",
        "datetime_local": "string",
        "coverage": "string",
        "landed_at": "timestamp",
    },
)

# One row per reading, with its station and calendar features.
CLEAN_READINGS = Table(
    "clean_readings",
    {
        "location_id": "bigint",
        "location_name": "string",
        "locality": "string",
        "state": "string",
        "country_name": "string",
        "latitude": "double",
        "longitude": "double",
        "sensor_id": "bigint",
        "parameter": "string",
        "units": "string",
        "value": "double",
        "coverage": "double",
        "datetime_utc": "timestamp",
        "datetime_local": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_name": "string",
        "hour": "int",
        "is_weekend": "int",
    },
)
PROCESSED_FILES = Table("processed_files", {"file_id": "bigint", "content": "string"})
FLAT_READINGS = Table(
    "flat_readings", {"id": "bigint", **CLEAN_READINGS.columns, "is_weekend": "boolean"}
)

# The star schema: a station dimension and one fact per station, sensor, pollutant and local day.
FACT_COLUMNS = {
    "location_id": "bigint",
    "sensor_id": "bigint",
    "pollutant": "string",
    "pollutant_display": "string",
    "value": "double",
    "units": "string",
    "min_value": "double",
    "max_value": "double",
    "coverage_percent": "double",
    "measurement_date": "date",
    "year": "int",
    "month": "int",
    "month_name": "string",
    "day": "int",
    "weekday": "string",
}
LOCATIONS = Table(
    "locations",
    {
        "location_id": "bigint",
        "location_name": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("location_id",),
    sorted_by=("state", "city", "location_id"),
)
MEASUREMENTS = Table(
    "measurements",
    {"id": "bigint", **FACT_COLUMNS},
    key=("location_id", "sensor_id", "measurement_date", "pollutant"),
    dated_by="measurement_date",
    sorted_by=("pollutant", "measurement_date", "location_id", "sensor_id"),
)
MEASUREMENT_BATCHES = Table(
    "measurement_batches", {"row_id": "bigint", "batch_no": "int", **FACT_COLUMNS}
)

# Manually maintained lookup tables.
STATE_RULES = Table(
    "state_rules",
    {"priority": "bigint", "kind": "string", "term": "string", "state": "string"},
)
GAZETTEER = Table(
    "gazetteer",
    {
        "place_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "address": "string",
    },
)
POLLUTANTS = Table(
    "pollutants",
    {
        "pollutant": "string",
        "pollutant_display": "string",
        "daily_limit": "double",
        "ppb_factor": "double",
        "bands": "array<struct<lo:double,hi:double,index_lo:double,index_hi:double>>",
    },
)
