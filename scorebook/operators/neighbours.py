"""Exact k-nearest-neighbour search over low-dimensional points with coordinates between 0 and 1.

Avoids a cross join. Adjacent points on a Z-order curve give each point a search radius that is
guaranteed to contain its nearest neighbours. Each point then probes only the cells that this
radius overlaps, on a grid whose cell size is close to the radius. Dense regions are thus
searched on fine grids and sparse ones on coarse grids, in a single equi-join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from scorebook.operators.joins import join_lookup
from scorebook.sources.storage import checkpoint, checkpoint_with_metric

# The finest grid has 2 ** MAX_GRID_LEVEL cells along each axis.
MAX_GRID_LEVEL = 40

# Added to each search radius to absorb floating-point rounding error.
_EPSILON = 1e-12


def nearest_neighbours(
    points: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours with rank (``place``), id and Euclidean ``distance``.

    ``id_col`` must be unique, and ties are broken by ascending id. ``points`` is read twice.
    """
    # The search runs once per distinct location. No result can include more than k + 1 of the
    # points at one location, so the rest are pruned up front.
    candidates = checkpoint(
        _top_k_per_group(points, axes, [id_col], k + 1).select(id_col, *axes)
    )
    radii, levels = checkpoint_with_metric(
        _compute_search_radii(candidates, axes, k), collect_set("level")
    )

    neighbours = candidates.toDF("neighbour", *(f"other_{axis}" for axis in axes))
    grid_index = neighbours.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).withColumns({f"cell_{axis}": _cell_index(col(f"other_{axis}")) for axis in axes})
    within_radius = (
        _explode_candidate_cells(radii, axes)
        .join(grid_index, ["level", *(f"cell_{axis}" for axis in axes)])
        .withColumn(
            "distance",
            _euclidean_norm([col(axis) - col(f"other_{axis}") for axis in axes]),
        )
        .filter(col("distance") <= col("radius"))
        .select(*axes, "neighbour", "distance")
    )
    order_cols = ["distance", "neighbour"]
    by_location = _top_k_per_group(within_radius, axes, order_cols, k + 1).drop("place")
    pairs = join_lookup(points, by_location, axes, "inner")
    nearest = _top_k_per_group(
        pairs.filter(col(id_col) != col("neighbour")), [id_col], order_cols, k
    )
    return nearest.select(id_col, "place", "neighbour", "distance")


def _compute_search_radii(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Compute each location's grid ``level`` and a ``radius`` that contains ``k`` other points."""
    z_ordered = points.withColumn("curve", _z_order(axes))
    # Any k points give a valid radius, so partition boundaries do not affect correctness.
    partitioned = z_ordered.repartitionByRange("curve").withColumn(
        "piece", spark_partition_id()
    )
    curve_window = Window.partitionBy("piece").orderBy("curve", *axes)
    nearby_points = collect_list(struct(*axes)).over(
        curve_window.rowsBetween(-3 * k, 3 * k)
    )
    distances = transform(
        "around", lambda other: _euclidean_norm([col(a) - other[a] for a in axes])
    )
    # The list includes the point itself, at index 0 once sorted.
    upper_bound = coalesce(get(sort_array(distances), k), lit(math.sqrt(len(axes))))
    level = least(greatest(floor(-log2("radius")), lit(0)), lit(MAX_GRID_LEVEL))
    return (
        partitioned.withColumn("around", nearby_points)
        .groupBy(*axes)
        .agg((F.min(upper_bound) + _EPSILON).alias("radius"))
        .withColumn("level", level.cast("int"))
    )


def _explode_candidate_cells(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Explode each location into the grid cells that its search radius overlaps.

    A cell is at least as wide as the radius, so there are at most three along each axis.
    """
    radius = col("radius")
    for axis in axes:
        cells = sequence(
            _cell_index(col(axis) - radius), _cell_index(col(axis) + radius)
        )
        df = df.withColumn(f"cell_{axis}", explode(cells))
    return df


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate * F.pow(2, "level"))


def _z_order(axes: Sequence[str]) -> Column:
    """Compute the Z-order (Morton) code by interleaving the coordinates' leading bits."""
    bits = 62 // len(axes)
    terms = (
        f"shiftleft(bigint(bit_get(floor(`{axis}` * {2**bits - 1}), {bit})), {bit * len(axes) + i})"
        for bit in range(bits)
        for i, axis in enumerate(axes)
    )
    return expr(" + ".join(terms))


def _euclidean_norm(offsets: list[Column]) -> Column:
    return sqrt(sum(offset * offset for offset in offsets))


def _top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group. Spark also applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(col("place") <= k)
