"""Full refresh from the landed pages in a data directory into a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.refresh.stages import Refresh
from hazeworks.plans.warehouse.summary import MONTHLY_SUMMARY
from hazeworks.sources.scratch import new_scratch_path


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the landed pages and return the monthly city summary."""
    refresh = Refresh(spark, data_dir, new_scratch_path(spark, "refresh"))
    refresh.run()
    return refresh.warehouse.read(MONTHLY_SUMMARY)
