"""Map queries over the star schema in a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.maps import surfaces
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, POLLUTANTS
from hazeworks.sources.tables import read_star_tables, read_tables


def interpolated_pm25_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly mean PM2.5 onto a half-degree grid from stations within 100 km."""
    return surfaces.interpolate_grid(*read_star_tables(spark, data_dir))


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly mean PM2.5 with that of its five nearest neighbours."""
    return surfaces.compare_with_neighbours(*read_star_tables(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's contiguous regions of grid cells above the PM2.5 limit."""
    inputs = read_tables(spark, data_dir, MEASUREMENTS, LOCATIONS, POLLUTANTS)
    return surfaces.find_hotspot_regions(*inputs)
