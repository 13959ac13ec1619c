"""Exact k-nearest-neighbour search on the sphere, using only equi-joins.

1. Locations with the same coordinates share one search, and only the first few by name are neighbour candidates.
2. Points are sorted along a Z-order curve. The points adjacent to each one on the curve give its search radius
   (``reach``): a distance that is guaranteed to contain enough neighbours.
3. Each point probes at most eight cells, at the grid level whose cells are just wide enough for its radius. Dense
   areas use small cells and sparse areas use large ones, and every point within the radius is covered.
4. Distances tie within a metre, so no grid can separate points that are nearly coincident or at a pole. A cell
   with both many probes and many candidates is searched as a tree instead, pruning every branch that is farther,
   or equally far and later by name, than the neighbours found so far.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    dense_rank,
    explode,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meteomart.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_distance,
    great_circle_km,
    unit_vector,
)
from meteomart.operators.lookups import with_join_hint
from meteomart.storage import materialize, store

_DISTANCE_DECIMALS = 3

# Lengths are in Earth radii. The tolerance covers every location whose distance could round to a tie.
_UNIT_SPHERE_DIAMETER = 2.0
_TIE_TOLERANCE = 1.1 * 10**-_DISTANCE_DECIMALS / EARTH_RADIUS_KM

# The finest grid has cells of about 6 m, and its three coordinates pack into one 64-bit integer.
_CELLS_PER_AXIS = 2**21
_MIN_CELL_SIZE = _UNIT_SPHERE_DIAMETER / _CELLS_PER_AXIS
_LEVEL_RATIO = 4.0

# The curve is split into segments of at most 4,096 sites, which bounds the sites per window or join key.
_CURVE_SEGMENT_BITS = 12

# A cell is dense if its probe and candidate counts both exceed this. Other cells produce few pairs per point.
_DENSE_CELL_THRESHOLD = 64
# Upper bound on the floating-point error in a unit vector and in the distance derived from it.
_FLOAT_TOLERANCE = 1e-14
_PROBE_COLUMNS = ["province_name", "lat", "lon", "point", "reach"]


def nearest_locations(locations: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` nearest neighbours of each location, ranked from 1, with no distance limit.

    Distances are great-circle kilometres rounded to three decimals, and ties are broken by ascending name.
    Names must be unique. Locations without finite coordinates are excluded.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    is_finite = hypot("lat", "lon") < math.inf
    valid_locations = locations.filter(is_finite).select("province_name", "lat", "lon")
    # Search for one extra neighbour, because a location may appear in its own results.
    k = count + 1
    sites = materialize(
        _with_search_radius(_limit_names_per_point(valid_locations, k), k)
    )
    nearest = _find_nearest_neighbours(sites, k).drop("province_name")
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_name"] != col("province_name")
    )
    return (
        valid_locations.join(nearest, ["lat", "lon"])
        .select(
            "province_name",
            posexplode(F.slice(neighbours, 1, count)).alias("index", "found"),
        )
        .select(
            "province_name",
            (col("index") + 1).alias("neighbour_rank"),
            "found.neighbour_name",
            "found.distance_km",
        )
    )


def _limit_names_per_point(locations: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` names at each point. Later names lose every tie-break, so they are never neighbours."""
    name_rank = row_number().over(
        Window.partitionBy("lat", "lon").orderBy("province_name")
    )
    return (
        locations.withColumn("name_rank", name_rank)
        .filter(col("name_rank") <= k)
        .withColumn("point", unit_vector(col("lat"), col("lon")))
    )


def _z_order_index(point: Column) -> Column:
    """Return the Z-order index of a point. Parsing binary digits as octal spaces them three bits apart."""
    max_cell_index = lit(_CELLS_PER_AXIS - 1)
    indexes = (
        least(floor((point[axis] + 1) / _MIN_CELL_SIZE), max_cell_index)
        for axis in AXES
    )
    x, y, z = (conv(F.bin(index), 8, 10).cast("long") for index in indexes)
    return 4 * x + 2 * y + z


def _with_search_radius(sites: DataFrame, k: int) -> DataFrame:
    """Add each site's curve segment (``stretch``), search radius (``reach``) and matching grid ``level``."""
    curve_window = (
        Window.partitionBy("stretch").orderBy("curve_position").rowsBetween(-k, k)
    )
    distances = sort_array(
        transform("nearby", lambda other: chord_distance(col("point"), other))
    )
    radius = (
        coalesce(get(distances, k - 1), lit(_UNIT_SPHERE_DIAMETER)) + _TIE_TOLERANCE
    )
    level = greatest(ceil(log(_LEVEL_RATIO, 2 * col("reach") / _MIN_CELL_SIZE)), lit(0))
    return (
        sites.withColumn("curve_position", _z_order_index(col("point")))
        .orderBy("curve_position", "province_name")
        .withColumn(
            "stretch", shiftright(monotonically_increasing_id(), _CURVE_SEGMENT_BITS)
        )
        .withColumn("nearby", collect_list("point").over(curve_window))
        .withColumn("reach", radius)
        .withColumn("level", level.cast("int"))
        .drop("curve_position", "nearby")
    )


def _assign_grid_cells(sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probes and the candidate sites in the probed cells.

    Each point, identified by its first name in sort order, has one probe per ``cell`` within its search radius.
    """
    point, radius = col("point"), col("reach")
    cell_size = _MIN_CELL_SIZE * F.pow(_LEVEL_RATIO, "level")

    probes = sites.filter(col("name_rank") == 1)
    for axis in AXES:
        cell_indexes = sequence(
            floor((point[axis] - radius) / cell_size),
            floor((point[axis] + radius) / cell_size),
        )
        probes = probes.withColumn(axis, explode(cell_indexes))
    probes = probes.select(*_PROBE_COLUMNS, xxhash64("level", *AXES).alias("cell"))

    # There are twelve levels between the finest cell and the whole Earth.
    levels_in_use = sites.agg(collect_set("level")).first()[0]
    sites_by_level = sites.withColumn(
        "level", explode(lit(levels_in_use).cast("array<int>"))
    ).select(
        xxhash64("level", *(floor(point[axis] / cell_size) for axis in AXES)).alias(
            "cell"
        ),
        "stretch",
        struct("province_name", "lat", "lon", "point").alias("other"),
    )
    probe_counts = with_join_hint(
        probes.groupBy("cell").agg(F.count("*").alias("probes"))
    )
    return probes, materialize(sites_by_level.join(probe_counts, "cell"))


def _find_nearest_neighbours(sites: DataFrame, k: int) -> DataFrame:
    """Return one row per point, with its ``k`` closest locations in the sorted array ``nearest``."""
    probes, candidates = _assign_grid_cells(sites)
    candidate_counts = (
        candidates.filter(col("probes") > _DENSE_CELL_THRESHOLD).groupBy("cell").count()
    )
    dense_cells = candidate_counts.filter(col("count") > _DENSE_CELL_THRESHOLD).select(
        "cell"
    )
    if dense_cells.isEmpty():
        return _select_nearest_candidates(
            _join_candidates_by_cell(probes, candidates), k
        )

    dense_cells = with_join_hint(dense_cells)
    nearest = _select_nearest_candidates(
        _join_candidates_by_cell(
            probes, candidates.join(dense_cells, "cell", "left_anti")
        ),
        k,
    )
    return _search_trees(
        *(df.join(dense_cells, "cell", "left_semi") for df in (probes, candidates)),
        nearest,
        k
    )


def _with_found(pairs: DataFrame) -> DataFrame:
    """Add ``found``, the (distance, name) sort key, to each pair of a probe and an ``other`` site."""
    distance = great_circle_km(
        col("lat"), col("lon"), col("other.lat"), col("other.lon")
    )
    return pairs.withColumn("found", _rank_key(distance))


def _rank_key(distance_km: Column) -> Column:
    rounded = F.round(distance_km, _DISTANCE_DECIMALS)
    return struct(
        rounded.alias("distance_km"), col("other.province_name").alias("neighbour_name")
    )


def _join_candidates_by_cell(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    # A remote location may probe a cell that contains most of the others. Adding the curve segment to the
    # join key spreads such a skewed cell across tasks in proportion to its size.
    cell_segments = candidates.select("cell", "stretch").distinct()
    # Force sort-merge joins: Spark's size estimates ignore explode, so it could broadcast an oversized table.
    pairs = probes.join(cell_segments.hint("merge"), "cell").join(
        candidates.hint("merge"), ["cell", "stretch"]
    )
    return _with_found(pairs).filter(
        chord_distance(col("point"), col("other.point")) <= col("reach")
    )


def _select_nearest_candidates(pairs: DataFrame, k: int) -> DataFrame:
    return (
        pairs.select("province_name", "lat", "lon", "found")
        .withColumn(
            "rank",
            dense_rank().over(Window.partitionBy("province_name").orderBy("found")),
        )
        .filter(col("rank") <= k)
        .groupBy("province_name", "lat", "lon")
        .agg(sort_array(collect_set("found")).alias("nearest"))
    )


def _search_trees(
    probes: DataFrame, candidates: DataFrame, nearest: DataFrame, k: int
) -> DataFrame:
    """Refine ``nearest`` by traversing the priority search tree of each dense cell, one level at a time.

    Each node holds the site whose name sorts first and splits the rest at the midpoint of their bounding box.
    A probe descends into a node only if the distance to that box and that name could still rank in its top ``k``.
    """
    point, box_min, box_max, candidate = (
        col(name) for name in ("point", "low", "high", "other")
    )

    def map_axes(axis_fn) -> Column:
        return struct(*(axis_fn(axis).alias(axis) for axis in AXES))

    def is_in_upper_half(axis: str) -> Column:
        """Check if the site is above the box's midpoint. Sites lie on a surface, so the shortest axis is not split."""
        shortest_side = least(
            *(
                struct(box_max[name] - box_min[name], lit(name).alias("axis"))
                for name in AXES
            )
        )
        return (shortest_side["axis"] != axis) & (
            candidate["point"][axis] > (box_min[axis] + box_max[axis]) / 2
        )

    box_distance = chord_distance(
        point,
        map_axes(
            lambda axis: greatest(box_min[axis], least(point[axis], box_max[axis]))
        ),
    )
    lower_bound = _rank_key(
        2
        * EARTH_RADIUS_KM
        * asin(greatest(box_distance - _FLOAT_TOLERANCE, lit(0.0)) / 2)
    )
    may_improve = coalesce(lower_bound < get("nearest", k - 1), lit(True))
    # Sites that differ only by floating-point error, as at a pole, cannot be split spatially, so split them by hash.
    hash_bucket = when(
        chord_distance(box_min, box_max) < _FLOAT_TOLERANCE,
        pmod(xxhash64("node", candidate["province_name"]), 2),
    )
    child_id = xxhash64("node", hash_bucket, map_axes(is_in_upper_half))

    candidates = candidates.select("cell", col("cell").alias("node"), candidate)
    while not probes.isEmpty():
        candidates = store(candidates)
        node_bounds = candidates.groupBy("cell", "node").agg(
            F.min(candidate).alias("other"),
            F.count("*").alias("sites"),
            map_axes(lambda axis: F.min(candidate["point"][axis])).alias("low"),
            map_axes(lambda axis: F.max(candidate["point"][axis])).alias("high"),
        )
        nodes = store(node_bounds)
        visits = store(
            _with_found(probes.join(nodes, "cell")).filter(box_distance <= col("reach"))
        )
        current_neighbours = nearest.withColumn("found", explode("nearest")).drop(
            "nearest"
        )
        nearest = store(
            _select_nearest_candidates(
                current_neighbours.union(visits.select(*current_neighbours.columns)), k
            )
        )
        non_leaf_visits = visits.filter(col("sites") > 1).join(
            nearest.drop("lat", "lon"), "province_name", "left"
        )
        probes = non_leaf_visits.filter(may_improve).select(
            *_PROBE_COLUMNS, col("node").alias("cell")
        )
        candidates = (
            candidates.join(nodes.withColumnRenamed("other", "first"), ["cell", "node"])
            .filter(candidate != col("first"))
            .select(col("node").alias("cell"), child_id.alias("node"), candidate)
        )
    return nearest
