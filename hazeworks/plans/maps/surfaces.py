"""Grid interpolation, neighbour comparison and hotspot detection for monthly mean PM2.5."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    size,
    struct,
    try_divide,
)

from hazeworks.functions.geo import has_valid_coordinates
from hazeworks.functions.numbers import round_float_noise
from hazeworks.functions.times import month_start
from hazeworks.operators.components import with_components
from hazeworks.operators.joins import broadcast_if_small
from hazeworks.operators.spatial import (
    COORDINATE_COLUMNS,
    with_nearest_neighbours,
    join_within_radius,
)
from hazeworks.plans.reports.totals import (
    PM25,
    mean,
    filter_by_pollutant,
    aggregate_station_totals,
    aggregate_totals,
)
from hazeworks.sources.scratch import checkpoint

# Station-to-grid-point distances are clamped to this minimum when computing weights.
MIN_DISTANCE_KM = 1.0

# (north, east) offsets for four of a cell's eight neighbours; symmetry covers the other four.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


class Grid(NamedTuple):
    """A regular grid of points `step` degrees apart within an inclusive bounding box."""

    south: float = 6.0
    north: float = 38.0
    west: float = 66.0
    east: float = 98.0
    step: float = 0.5

    def points(self, spark: SparkSession) -> DataFrame:
        num_rows = round((self.north - self.south) / self.step) + 1
        num_cols = round((self.east - self.west) / self.step) + 1
        return spark.range(num_rows * num_cols).select(
            (self.south + self.step * floor(col("id") / num_cols)).alias("latitude"),
            (self.west + self.step * (col("id") % num_cols)).alias("longitude"),
        )


def _compute_station_monthly_means(facts: DataFrame, stations: DataFrame) -> DataFrame:
    geolocated_stations = stations.filter(has_valid_coordinates())
    monthly_totals = aggregate_station_totals(
        filter_by_pollutant(facts, PM25), geolocated_stations, month_start()
    )
    return monthly_totals.withColumn("avg_pm25", mean())


def interpolate_grid(
    facts: DataFrame, stations: DataFrame, grid: Grid = Grid(), radius_km: float = 100.0
) -> DataFrame:
    """Interpolate monthly PM2.5 onto the grid by inverse distance weighting (IDW).

    Each grid point uses the stations within `radius_km`, weighted by inverse squared distance.
    """
    weight = 1 / F.pow(greatest("distance_km", lit(MIN_DISTANCE_KM)), 2)
    grid_points = broadcast_if_small(grid.points(facts.sparkSession))
    return (
        join_within_radius(
            _compute_station_monthly_means(facts, stations), grid_points, radius_km
        )
        .groupBy(
            "month_start",
            *(col(f"centre_{name}").alias(name) for name in COORDINATE_COLUMNS),
        )
        .agg(
            count("*").alias("stations"),
            (F.sum(weight * col("avg_pm25")) / F.sum(weight)).alias("pm25"),
        )
    )


def compare_with_neighbours(
    facts: DataFrame,
    stations: DataFrame,
    max_neighbours: int = 5,
    radius_km: float = 50.0,
) -> DataFrame:
    """Compare each station's monthly PM2.5 with the mean of its nearest reporting neighbours."""
    base_columns = ("location_id", "month_start", "avg_pm25")
    points = _compute_station_monthly_means(facts, stations).select(
        *base_columns, *COORDINATE_COLUMNS
    )
    with_neighbours = with_nearest_neighbours(
        points, ["month_start"], "location_id", max_neighbours, radius_km
    )
    neighbour_sum = aggregate("nearest.avg_pm25", lit(0.0), lambda acc, x: acc + x)
    return with_neighbours.select(
        *base_columns,
        size("nearest").cast("bigint").alias("neighbours"),
        get("nearest.location_id", 0).alias("nearest_location_id"),
        try_divide(neighbour_sum, size("nearest")).alias("neighbour_pm25"),
    )


def find_hotspot_regions(
    facts: DataFrame,
    stations: DataFrame,
    pollutants: DataFrame,
    cells_per_degree: int = 2,
) -> DataFrame:
    """Return each month's grid cells above the PM2.5 limit, labelled by connected component."""
    cell_y = floor(cells_per_degree * col("latitude")).cast("int").alias("cell_y")
    cell_x = floor(cells_per_degree * col("longitude")).cast("int").alias("cell_x")
    daily_limit = filter_by_pollutant(pollutants, PM25).select("daily_limit").scalar()
    hotspot_cells = checkpoint(
        aggregate_totals(
            _compute_station_monthly_means(facts, stations),
            "month_start",
            cell_y,
            cell_x,
        )
        .select(
            struct("month_start", "cell_y", "cell_x").alias("cell"),
            round_float_noise(mean()).alias("avg_pm25"),
        )
        .filter(col("avg_pm25") > daily_limit)
    )
    cell = col("cell")
    adjacent_cells = [
        cell.withField("cell_y", cell["cell_y"] + dy).withField(
            "cell_x", cell["cell_x"] + dx
        )
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges = hotspot_cells.select(
        cell, explode(array(*adjacent_cells)).alias("beside")
    ).join(hotspot_cells.select(cell.alias("beside")), "beside", "semi")
    return with_components(hotspot_cells, "cell", edges).select(
        "cell.*",
        "avg_pm25",
        col("component.cell_y").alias("region_y"),
        col("component.cell_x").alias("region_x"),
        col("component_size").alias("region_cells"),
    )
