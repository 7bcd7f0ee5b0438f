"""Exact great-circle distance joins, implemented as equi-joins on grid cells.

The grid consists of cubes in Earth-centred coordinates, so the poles and the antimeridian need no
special handling. All inputs must have non-null, in-range `latitude` and `longitude` in degrees.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
)

from hazeworks.functions.geo import cartesian_km, great_circle_km, z_order
from hazeworks.operators.joins import join_dimension, join_salted, join_null_safe
from hazeworks.operators.ordering import SLICE_COLUMN, assign_range_slices
from hazeworks.operators.rows import top_n_per_key
from hazeworks.sources.scratch import checkpoint

COORDINATE_COLUMNS = ("latitude", "longitude")

_CELL_AXIS_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")

# Distances in kilometres are tied if they are equal to this many decimal places.
_TIE_DECIMALS = 6

# Added to every search radius to cover ties and floating-point error.
_TOLERANCE_KM = 1e-5


def distance_sort_order(tiebreak_col: str) -> list[Column]:
    """Return sort keys for ascending `distance_km`, breaking ties by `tiebreak_col`."""
    return [floor(col("distance_km") * 10**_TIE_DECIMALS + 0.5), col(tiebreak_col)]


def _with_cell_key(df: DataFrame, grid_keys: Sequence[str]) -> DataFrame:
    """Combine `grid_keys`, which identify the grid, and the cell axes into the join key `_cell`."""
    return df.withColumn("_cell", struct(*grid_keys, *_CELL_AXIS_COLUMNS)).drop(
        *_CELL_AXIS_COLUMNS
    )


def _assign_grid_cell(
    points_df: DataFrame, cell_size: Column, *grid_keys: str
) -> DataFrame:
    cell_indices = {
        name: floor(axis / cell_size)
        for name, axis in zip(_CELL_AXIS_COLUMNS, cartesian_km(*COORDINATE_COLUMNS))
    }
    return _with_cell_key(points_df.withColumns(cell_indices), grid_keys)


def _explode_nearby_cells(
    centres_df: DataFrame, radius: Column, cell_size: Column, *grid_keys: str
) -> DataFrame:
    """Return one row per centre and grid cell within `radius`.

    Each centre yields at most eight cells, because `cell_size` is at least twice the radius.
    """
    for name, axis in zip(_CELL_AXIS_COLUMNS, cartesian_km(*COORDINATE_COLUMNS)):
        cell_indices = sequence(
            floor((axis - radius) / cell_size), floor((axis + radius) / cell_size)
        )
        centres_df = centres_df.withColumn(name, explode(cell_indices))
    renamed_df = centres_df.withColumnsRenamed(
        {name: f"centre_{name}" for name in COORDINATE_COLUMNS}
    )
    return _with_cell_key(renamed_df, grid_keys)


def _distance_to_centre() -> Column:
    return great_circle_km(
        *map(col, ("centre_latitude", "centre_longitude", *COORDINATE_COLUMNS))
    )


def join_within_radius(
    points_df: DataFrame, centres_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per point and centre at most `radius_km` apart, with their `distance_km`.

    The centre's coordinates become `centre_latitude` and `centre_longitude`. Only the centres are
    replicated across cells, so they should be the smaller and sparser side. Points in a hot cell
    are distributed across several tasks.
    """
    search_radius = lit(radius_km + _TOLERANCE_KM)
    search_cells_df = _explode_nearby_cells(
        centres_df, search_radius, 2 * search_radius
    )
    return (
        join_dimension(
            _assign_grid_cell(points_df, 2 * search_radius),
            search_cells_df,
            "_cell",
            points_df.columns,
        )
        .withColumn("distance_km", _distance_to_centre())
        .filter(col("distance_km") <= radius_km)
        .drop("_cell")
    )


def _compute_search_radii(
    points_df: DataFrame, keys: Sequence[str], k: int, radius_km: float
) -> DataFrame:
    """Compute a radius `_reach` per location that contains `k` other points, up to `radius_km`.

    The distances to any `k` points give an upper bound. Neighbours along a Z-order curve give a
    tight one and can be found by sorting.
    """
    z_indexed_df = points_df.select(
        *keys, *COORDINATE_COLUMNS, z_order(*map(col, COORDINATE_COLUMNS)).alias("_z")
    )
    neighbour_window = (
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_z").rowsBetween(-2 * k, 2 * k)
    )
    distances = transform(
        "_nearby",
        lambda neighbour: great_circle_km(
            *map(col, COORDINATE_COLUMNS), neighbour.latitude, neighbour.longitude
        ),
    )
    upper_bound = least(get(sort_array(distances), k), lit(float(radius_km)))
    return (
        assign_range_slices(z_indexed_df, [*keys, "_z"])
        .withColumn(
            "_nearby", collect_list(struct(*COORDINATE_COLUMNS)).over(neighbour_window)
        )
        .groupBy(*keys, *COORDINATE_COLUMNS)
        .agg((F.min(upper_bound) + _TOLERANCE_KM).alias("_reach"))
    )


def with_nearest_neighbours(
    points_df: DataFrame, keys: Sequence[str], id_col: str, k: int, radius_km: float
) -> DataFrame:
    """Add `nearest`: each point's `k` nearest neighbours with the same key within `radius_km`.

    It is an array of structs of their remaining columns, sorted by distance and then by `id_col`.

    Comparing all points within the radius would be quadratic in dense areas. Instead, each
    location uses an adaptive search radius and a grid with a matching cell size, so it is compared
    with a few dozen candidates regardless of local density. The result is still exact.
    """
    points_df = checkpoint(points_df)
    location_keys = [*keys, *COORDINATE_COLUMNS]
    attribute_cols = [name for name in points_df.columns if name not in location_keys]

    # Co-located points tie on distance, so only those with the lowest ids can be neighbours.
    # Keep `k` + 1 throughout, because a point is not its own neighbour.
    eligible_df = top_n_per_key(
        points_df, location_keys, [id_col], k + 1, "_rank"
    ).drop("_rank")
    search_radii_df = checkpoint(
        _compute_search_radii(eligible_df, keys, k, radius_km).withColumn(
            "_level", ceil(log2(2 * col("_reach")))
        )
    )

    cell_size = F.pow(2.0, "_level")
    levels_in_use = search_radii_df.agg(collect_set("_level")).scalar()
    point_levels_df = eligible_df.withColumn("_levels", levels_in_use).select(
        *eligible_df.columns, explode("_levels").alias("_level")
    )
    grid_keys = [*keys, "_level"]
    point_cells_df = _assign_grid_cell(point_levels_df, cell_size, *grid_keys).drop(
        *grid_keys
    )
    search_cells_df = _explode_nearby_cells(
        search_radii_df, col("_reach"), cell_size, *grid_keys
    )
    # Both sides scale with the input, and Spark's size estimates ignore the per-cell replication.
    candidates_df = (
        join_salted(point_cells_df, search_cells_df, "_cell", [id_col])
        .withColumn("distance_km", _distance_to_centre())
        .filter(col("distance_km") <= least("_reach", lit(float(radius_km))))
        .withColumns({name: col(f"centre_{name}") for name in COORDINATE_COLUMNS})
    )
    nearest_df = (
        top_n_per_key(
            candidates_df, location_keys, distance_sort_order(id_col), k + 1, "_rank"
        )
        .groupBy(*location_keys)
        .agg(
            sort_array(collect_list(struct("_rank", *attribute_cols))).alias("nearest")
        )
    )
    neighbours = F.filter("nearest", lambda neighbour: neighbour[id_col] != col(id_col))
    return join_null_safe(points_df, nearest_df, location_keys, "left").withColumn(
        "nearest", F.slice(neighbours, 1, k)
    )
