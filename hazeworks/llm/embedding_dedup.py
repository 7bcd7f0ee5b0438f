"""Near-duplicate vectors by sorted projection passes (Charikar, 2002).

Each pass hashes every vector to the signs of its random projections and sorts the vectors by
those bits. Close vectors tend to land near each other, so each is compared with a bounded window
of the following ones. The verified pairs of all passes are united into components.

The passes are so many that a linked pair shares its leading bits in one of them. In a cluster of
similar vectors, linked or not, the run that shares those bits can be longer than any window. Such
runs are compared in full, block against block, so the chance of missing a link does not depend on
how the vectors are spread. Links are then counted exactly, in the same way, in each component.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    max_by,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hazeworks.llm.classes import (
    EDGE_SCHEMA,
    UnionFind,
    find_connected_components,
    with_component,
)
from hazeworks.llm.rows import join_results
from hazeworks.llm.spans import let
from hazeworks.llm.tiles import TILE_KEYS, assign_tiles, rebatch_by_group
from hazeworks.operators.joins import join_lookup
from hazeworks.operators.ordering import assign_row_numbers
from hazeworks.sources.scratch import stage_to_parquet

_HASH_BITS = 62

# A stretch of the order spans this many windows, so one vector in this many is sent twice.
_WINDOWS_PER_CHUNK = 8


@dataclass(frozen=True)
class RandomProjectionParams:
    """Vectors are linked from `min_cosine`. A pass compares each with the next `window`."""

    min_cosine: float = 0.98
    window: int = 256
    miss_chance: float = 1e-4
    block_rows: int = 1024
    seed: int = 1

    def leading_bits(self, vectors: int) -> float:
        """A pass compares every pair that shares this many leading bits, rounded down.

        They are so many that fewer than a window of evenly spread `vectors` share them. Two more
        bits keep most runs within a window where the spread is less even.
        """
        return math.log2(max(vectors / self.window, 1)) + 2

    def passes(self, vectors: int) -> int:
        """Enough passes that a pair at the threshold is missed with at most `miss_chance`."""
        found = (1 - math.acos(self.min_cosine) / math.pi) ** self.leading_bits(vectors)
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-found))
            if found < 1
            else 1
        )


def _l2_normalize(vector: Column) -> Column:
    """A vector scaled to length one in doubles; null if it is null, zero, or not wholly finite."""

    def scaled_by(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda by: transform(values, lambda value: value / by))

    def normalised(values: Column) -> Column:
        return scaled_by(values, sqrt(_dot(values, values)))

    doubles = vector.cast("array<double>")
    # NaN counts as larger than infinity. Dividing by the largest value first avoids overflow.
    largest = array_max(transform(doubles, lambda v: coalesce(F.abs(v), lit(math.inf))))
    has_direction = (largest > 0) & (largest < math.inf)
    return when(has_direction, let(scaled_by(doubles, largest), normalised))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _is_valid_embedding() -> Column:
    vector = col("embedding")
    finite = forall(vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False)))
    known = col("vec_id").isNotNull() & col("label").isNotNull()
    return known & finite & exists(vector, lambda value: value != 0)


def _exact_duplicate_key() -> Column:
    """128 bits that are equal for copies of a vector under one label; null for unusable rows."""
    halves = (
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return when(_is_valid_embedding(), struct(*halves))


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as unit rows in double precision. Shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sign_hashes(passes: int, seed: int) -> Column:
    """For each pass, the signs of `embedding` on its random planes, as the bits of a number."""

    @arrow_udf("array<bigint>")
    def hashes(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), passes), np.int64)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            directions = _to_normalized_matrix(vectors.take(rows))
            random = np.random.default_rng(seed)
            for number in range(passes):
                signs = directions @ random.standard_normal((length, _HASH_BITS)) > 0
                codes[rows, number] = signs @ (1 << np.arange(_HASH_BITS))
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * passes
        return pa.ListArray.from_arrays(offsets, codes.ravel())

    return hashes("embedding")


def _rank_by_hash(vectors: DataFrame, method: RandomProjectionParams) -> DataFrame:
    """For each vector and pass, its `rank` and its `group`: the run that has its leading bits."""
    most = vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    hashes = _sign_hashes(method.passes(most), method.seed)
    entries = vectors.select(
        "key", "member", "space", posexplode(hashes).alias("pass", "hash")
    )
    ranked = assign_row_numbers(entries, ["pass", "space", "hash", "key"], "rank").rows
    bits = shiftright("hash", _HASH_BITS - math.floor(method.leading_bits(most)))
    return ranked.select(
        "key", "member", "rank", xxhash64("pass", "space", bits).alias("group")
    )


def _split_into_chunks(vectors: DataFrame, orders: DataFrame, window: int) -> DataFrame:
    """The vectors in the order of each pass, cut into overlapping stretches of bounded size."""
    stretch = window * _WINDOWS_PER_CHUNK
    ranks = orders.groupBy("key").agg(collect_list("rank").alias("ranks"))

    # The first window of each stretch is also sent to the stretch before it.
    stretches = sequence(
        *(floor((col("rank") - back) / stretch) for back in (window, 0))
    )
    return (
        vectors.join(ranks, "key")
        .withColumn("rank", explode("ranks"))
        .select(
            "member", "space", "embedding", "rank", explode(stretches).alias("stretch")
        )
        .repartition("stretch")
        .sortWithinPartitions("stretch", "rank")
    )


def _find_window_edges(
    vectors: DataFrame, orders: DataFrame, method: RandomProjectionParams
) -> DataFrame:
    """Edges that connect all linked pairs within a window of each other in some pass."""
    window = method.window

    def slide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, ("stretch", "space")):
            forest = UnionFind(rows["member"].to_numpy())
            for start, end in pairwise(offsets.tolist()):
                directions = _to_normalized_matrix(rows["embedding"][start:end])
                for at in range(0, end - start, window):
                    cosines = (
                        directions[at : at + window]
                        @ directions[at : at + 2 * window].T
                    )
                    linked = np.tril(np.triu(cosines >= method.min_cosine, 1), window)
                    forest.join(*(start + at + side for side in np.nonzero(linked)))
            yield forest.edges()

    return _split_into_chunks(vectors, orders, window).mapInArrow(slide, EDGE_SCHEMA)


def _iter_tile_links(
    rows: pa.RecordBatch, offsets: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each tile, the positions of its two sides and a matrix that has each link once."""
    second = rows["second"].to_numpy(zero_copy_only=False)
    diagonal = rows["first_block"].to_numpy() == rows["second_block"].to_numpy()
    for start, end in pairwise(offsets.tolist()):
        directions = _to_normalized_matrix(rows["embedding"][start:end])
        left = np.flatnonzero(~second[start:end])
        right = left if diagonal[start] else np.flatnonzero(second[start:end])
        linked = directions[left] @ directions[right].T >= min_cosine
        yield start + left, start + right, linked & (left[:, None] < right)


def _find_components(vectors: DataFrame, method: RandomProjectionParams) -> DataFrame:
    """The classes that the windows connect, joined by all links in runs longer than a window."""
    orders = _rank_by_hash(vectors, method)
    classes = find_connected_components(_find_window_edges(vectors, orders, method))
    lengths = orders.groupBy("group").count()
    long_runs = stage_to_parquet(
        lengths.filter(col("count") > method.window).select("group"), "runs"
    )
    if long_runs.isEmpty():
        return classes

    # Members of a run's largest class need not meet again, so a connected crowd takes linear time.
    crowded = join_lookup(orders.drop("rank"), long_runs, "group", ["key"])
    placed = stage_to_parquet(with_component(crowded, classes, "key"), "crowded")
    sizes = placed.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(max_by("component", "count").alias("largest"))
    marked = join_lookup(placed, stage_to_parquet(largest, "largest"), "group", ["key"])
    members = marked.join(vectors.select("key", "embedding"), "key").select(
        "group",
        "member",
        "component",
        "embedding",
        expr("component != largest").alias("active"),
        lit(1 / method.block_rows).alias("weight"),
    )

    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, TILE_KEYS):
            forest = UnionFind(rows["component"].to_numpy())
            for left, right, linked in _iter_tile_links(
                rows, offsets, method.min_cosine
            ):
                ones, others = np.nonzero(linked)
                forest.join(left[ones], right[others])
            yield forest.edges()

    return find_connected_components(
        classes.union(assign_tiles(members).mapInArrow(connect, EDGE_SCHEMA))
    )


def _flag_peripheral_members(members: DataFrame, min_cosine: float) -> DataFrame:
    """Mark as `active` the members that lie far from the centre of their `group`.

    The others are within half the linking angle of it, so any two of them are certainly linked.
    """
    coordinates = members.select("group", posexplode(_l2_normalize(col("embedding"))))
    sums = coordinates.groupBy("group", "pos").agg(F.sum("col").alias("col"))
    in_order = sort_array(collect_list(struct("pos", "col")))["col"]
    centres = sums.groupBy("group").agg(in_order.alias("sum"))
    centres = stage_to_parquet(
        centres.select("group", _l2_normalize(col("sum")).alias("centre")), "centres"
    )
    closeness = _dot(_l2_normalize(col("embedding")), col("centre"))
    in_core = closeness > math.cos(math.acos(min_cosine) / 2) + 1e-9
    marked = join_lookup(members, centres, "group", ["key"])
    return marked.withColumn("active", ~coalesce(in_core, lit(False))).drop("centre")


def _count_links(members: DataFrame, method: RandomProjectionParams) -> DataFrame:
    """Per `key`, how many rows of other vectors in its `group` it `links` with."""
    members = stage_to_parquet(
        _flag_peripheral_members(members, method.min_cosine), "members"
    )
    core = members.filter(~col("active"))
    core_sizes = stage_to_parquet(
        core.groupBy("group").agg(F.sum("copies").alias("rows")), "cores"
    )
    in_core = join_lookup(core, core_sizes, "group", ["key"]).select(
        "key", expr("rows - copies")
    )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, TILE_KEYS):
            copies = rows["copies"].to_numpy()
            links = np.zeros(len(rows), np.int64)
            for left, right, linked in _iter_tile_links(
                rows, offsets, method.min_cosine
            ):
                links[left] += linked @ copies[right]
                links[right] += copies[left] @ linked
            yield pa.record_batch({"key": rows["key"], "links": links})

    tiles = assign_tiles(members.withColumn("weight", lit(1 / method.block_rows)))
    compared = tiles.mapInArrow(
        count, "key struct<high: bigint, low: bigint>, links bigint"
    )
    return compared.union(in_core).groupBy("key").agg(F.sum("links").alias("links"))


def with_duplicate_vector_components(
    rows: DataFrame, method: RandomProjectionParams = RandomProjectionParams()
) -> DataFrame:
    """Add `n_links`, `component_id` (the least id that links lead to) and `kept`.

    `rows` have an integer `vec_id`, an `embedding` and a `label`. Only vectors with the same label
    and length are compared, and no pair below `min_cosine` is ever linked. A row links with nothing
    if its id, label or vector is null, or if the vector is zero or has a null or non-finite value.
    A row without an id has a null `component_id` and is kept.

    Every row counts as a vector, so repeated rows link with each other. Rows with the same id share
    their component. An empty table gives an empty result.
    """
    vec_id = col("vec_id").cast("bigint")
    usable = rows.select("vec_id", "embedding", "label").filter(_is_valid_embedding())
    space = xxhash64("label", size("embedding"))
    distinct = usable.groupBy(
        _exact_duplicate_key().alias("key"), space.alias("space"), "embedding"
    )
    vectors = stage_to_parquet(
        distinct.agg(F.min(vec_id).alias("member"), F.count("*").alias("copies")),
        "vectors",
    )

    classes = _find_components(vectors, method)
    placed = with_component(vectors, classes, "key")
    shared = stage_to_parquet(classes.select("component").distinct(), "components")
    members = join_lookup(placed, shared, "component", ["key"]).select(
        xxhash64("component", "space").alias("group"),
        "key",
        "member",
        "copies",
        "embedding",
    )
    verdicts = placed.join(_count_links(members, method), "key", "left").select(
        "key", "component", expr("coalesce(links, 0) + copies - 1").alias("links")
    )

    own_id = col("row.vec_id").cast("bigint")
    component = coalesce("component", own_id)
    columns = {
        "n_links": coalesce("links", lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(own_id),
    }
    return join_results(
        rows,
        _exact_duplicate_key(),
        stage_to_parquet(verdicts, "verdicts"),
        columns,
        "vec_id",
    )
