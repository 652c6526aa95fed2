"""Exact k-nearest-neighbour search over stations using equi-joins, for networks of any density.

Stations are 3D points inside a cube that is recursively subdivided into 4 x 4 x 4 cells. A query starts at a
cell and descends by joining to its children. At each level it prunes the cells outside a radius already known
to contain enough stations. Only leaf cells with few stations are scanned, so the number of candidates per
query is bounded regardless of station density or search distance.
Cartesian coordinates avoid special cases at the poles and the antimeridian.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    rint,
    struct,
    when,
)

from sunledger.functions.geo import to_cartesian, great_circle_km, has_valid_coordinates
from sunledger.operators.lookup import salted_join
from sunledger.operators.ordering import top_n_per_group
from sunledger.workspace import checkpoint_to_shared_folder

WORLD_EDGE_KM = 16384
FINEST_LEVEL = 10
LEAF_SIZE = 32

# Tables of at most this many fixed-width rows, under 100 bytes each, are broadcast.
BROADCAST_ROW_LIMIT = 500_000

# Distances in km are tied if they match to six decimal places, so the search radius gets a small margin.
TIE_DECIMALS = 6
_MARGIN_KM = 1e-5

_AXES = ("x", "y", "z")
_BITS_PER_AXIS = 2 * FINEST_LEVEL


def cell_edge_km(level: int) -> float:
    """Return the cell edge length at a level, from the whole Earth at level 0 down to 16 m."""
    return WORLD_EDGE_KM / 4**level


def grid_step(coordinate: str, level: int) -> str:
    """Return the SQL expression for a coordinate's grid index along one axis at the given level."""
    return f"floor(({coordinate} + {WORLD_EDGE_KM // 2}) / {cell_edge_km(level)}D)"


def cell_id(level: int) -> Column:
    """Encode ``x_step``, ``y_step`` and ``z_step`` as a cell id at the given level.

    The id packs the cell's minimum corner on the finest grid, 20 bits per axis, followed by four bits for the level.
    """
    unused_bits = 2 * (FINEST_LEVEL - level)
    corner_bits = (
        f"shiftleft({axis}_step, {4 + unused_bits + _BITS_PER_AXIS * i})"
        for i, axis in enumerate(_AXES)
    )
    return expr(" | ".join([*corner_bits, str(level)]))


def enclosing_cell(cell: str, level: int) -> Column:
    """Return the id of a cell's ancestor at the given coarser level."""
    axis_mask = (4**level - 1) << 2 * (FINEST_LEVEL - level)
    mask = sum(axis_mask << _BITS_PER_AXIS * i for i in range(len(_AXES)))
    return expr(f"{cell} & shiftleft({mask}L, 4) | {level}")


def with_spatial_position(stations: DataFrame) -> DataFrame:
    """Filter to stations with valid coordinates and add their Cartesian position and ``finest_cell``."""
    positions = stations.filter(has_valid_coordinates()).selectExpr(
        "station", "double(latitude) AS latitude", "double(longitude) AS longitude"
    )
    points = positions.withColumns(to_cartesian())
    grid_indices = {
        f"{axis}_step": expr(grid_step(axis, FINEST_LEVEL)) for axis in _AXES
    }
    return (
        points.withColumns(grid_indices)
        .withColumn("finest_cell", cell_id(FINEST_LEVEL))
        .drop(*grid_indices)
    )


def _euclidean_norm(components: list[str]) -> Column:
    return expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def min_distance_to_box() -> Column:
    """Return the minimum Euclidean distance from a point to a cell's bounding ``box``."""
    return _euclidean_norm(
        [
            f"greatest(box.min_{axis} - {axis}, {axis} - box.max_{axis}, 0D)"
            for axis in _AXES
        ]
    )


def max_distance_to_box() -> Column:
    """Return the Euclidean distance from a point to the farthest corner of a cell's bounding ``box``."""
    return _euclidean_norm(
        [
            f"greatest({axis} - box.min_{axis}, box.max_{axis} - {axis})"
            for axis in _AXES
        ]
    )


def _explode_cell_levels(
    points: DataFrame, first_level: int, last_level: int
) -> DataFrame:
    """Return one row per point and level, with the enclosing ``cell`` at that level."""
    cells = array(
        *(
            enclosing_cell("finest_cell", level)
            for level in range(first_level, last_level + 1)
        )
    )
    return points.withColumn("cell", explode(cells))


class SpatialIndex:
    """Hierarchical grid index of station positions for ``k``-nearest-neighbour queries."""

    def __init__(self, points: DataFrame, k: int, leaf_size: int = LEAF_SIZE) -> None:
        self._wanted = k
        self._leaf_size = leaf_size
        # Ties are broken by lowest id, so only the first k stations with identical coordinates can be returned.
        indexed_points = top_n_per_group(
            points, ["latitude", "longitude"], ["station"], k
        )
        self._points = checkpoint_to_shared_folder(indexed_points.drop("rank"))

        bounds = ", ".join(
            f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in _AXES
        )
        ancestors = array(
            *(enclosing_cell("cell", level) for level in range(FINEST_LEVEL))
        )
        self._cells = checkpoint_to_shared_folder(
            _explode_cell_levels(self._points, 0, FINEST_LEVEL)
            .groupBy("cell")
            .agg(expr("count(*) AS n_inside"), expr(f"struct({bounds}) AS box"))
            .withColumn("level", expr("int(cell & 15)"))
            .withColumn("parent", get(ancestors, col("level") - 1))
        )
        # Collect only one row per level, to determine the search depth and which tables can be broadcast.
        level_stats = (
            self._cells.groupBy("level").agg(F.count("*"), F.max("n_inside")).collect()
        )
        self._cell_counts = {level: n_cells for level, n_cells, _ in level_stats}
        self._n_points = max((max_points for *_, max_points in level_stats), default=0)
        self._depth = min(
            sum(max_points > leaf_size for *_, max_points in level_stats), FINEST_LEVEL
        )

        # All queries traverse the few cells in the top levels, so those levels share one broadcast.
        running_counts = itertools.accumulate(
            self._cell_counts[level] for level in range(1, self._depth + 1)
        )
        self._top_depth = sum(count <= BROADCAST_ROW_LIMIT for count in running_counts)
        self._top_cells = broadcast(self._cells.filter(f"level <= {self._top_depth}"))

    def cells(self, level: int) -> DataFrame:
        """Return the non-empty cells at a level, with ``cell``, ``parent``, ``n_inside`` and bounding ``box``."""
        return _with_join_hint(
            self._cells.filter(f"level = {level}"), self._cell_counts.get(level, 0)
        )

    def searches_from(self, origins: DataFrame) -> DataFrame:
        """Build a root-level query for each origin, with the search radius bounded using its enclosing cells."""
        position_cols = (
            any_value(name).alias(name) for name in origins.columns if name != "station"
        )
        radius = coalesce(
            F.min(self._enough_within()), lit(float(WORLD_EDGE_KM))
        ).alias("radius")
        cells = _explode_cell_levels(origins, 0, self._top_depth).join(
            self._top_cells, "cell", "left"
        )
        return (
            cells.groupBy("station")
            .agg(*position_cols, radius)
            .withColumn("cell", enclosing_cell("finest_cell", 0))
        )

    def search(self, queries: DataFrame, level: int, key: list[str]) -> DataFrame:
        """Return the candidates for each query as ``neighbour`` and ``distance_km``.

        A query is a point identified by ``key``, with a starting ``cell`` at the given level and a search
        ``radius`` in km. Its candidates include the ``k`` nearest stations within that cell and radius.
        """
        last_level = max(level, self._depth)
        passthrough_cols = [
            name for name in queries.columns if name not in ("cell", "radius")
        ]
        frontier = queries.selectExpr(
            "*", "CAST(NULL AS bigint) AS n_inside", "NULL AS box"
        )
        for child_level in range(level + 1, last_level + 1):
            frontier = self._descend(frontier, child_level, key, passthrough_cols)

        members = _explode_cell_levels(self._points, level, last_level).selectExpr(
            "cell",
            "station AS neighbour",
            "latitude AS their_latitude",
            "longitude AS their_longitude",
        )
        distance = great_circle_km(
            "latitude", "longitude", "their_latitude", "their_longitude"
        )
        candidates = _join_lookup(
            frontier,
            members,
            self._n_points * (last_level - level + 1),
            "cell",
            "inner",
            key,
        )
        return candidates.select(
            *passthrough_cols, "neighbour", distance.alias("distance_km")
        )

    def _enough_within(self) -> Column:
        """Return an upper bound on the k-th neighbour distance, or null if the cell has fewer than k stations."""
        return when(col("n_inside") >= self._wanted, max_distance_to_box())

    def _descend(
        self,
        frontier: DataFrame,
        level: int,
        key: list[str],
        passthrough_cols: list[str],
    ) -> DataFrame:
        """Expand non-leaf cells into their children, tighten the radius and prune the cells outside it."""
        level_cells = (
            self._top_cells
            if level <= self._top_depth
            else self._cells.filter(f"level = {level}")
        )
        children = level_cells.selectExpr(
            "parent", "struct(cell, n_inside, box) AS child"
        )
        # Leaf cells get a join key that matches no cell id, so the left join leaves them unchanged.
        parents = frontier.withColumn(
            "parent", expr(f"IF(n_inside <= {self._leaf_size}, ~cell, cell)")
        )
        cells = _join_lookup(
            parents, children, self._cell_counts.get(level, 0), "parent", "left", key
        ).selectExpr(
            *passthrough_cols,
            "radius",
            *(f"coalesce(child.{c}, {c}) AS {c}" for c in ("cell", "n_inside", "box")),
        )
        within_radius = min_distance_to_box() <= col("radius") + _MARGIN_KM
        radius = least(
            "radius", F.min(self._enough_within()).over(Window.partitionBy(*key))
        )
        return (
            cells.filter(within_radius)
            .withColumn("radius", radius)
            .filter(within_radius)
        )


def _with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    return df.hint("broadcast" if n_rows <= BROADCAST_ROW_LIMIT else "merge")


def _join_lookup(
    queries: DataFrame, table: DataFrame, n_rows: int, on: str, how: str, key: list[str]
) -> DataFrame:
    """Join queries to a lookup table, broadcasting it if small enough and otherwise salting to handle skew."""
    if n_rows <= BROADCAST_ROW_LIMIT:
        return queries.join(broadcast(table), on, how)
    return salted_join(
        checkpoint_to_shared_folder(queries), table, on, how, spread_by=struct(*key)
    )


def nearest_stations(
    origins: DataFrame, candidates: DataFrame, count: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find the ``count`` nearest other candidates at any distance for each origin, skipping invalid coordinates.

    Each row has the origin ``station``, a ``neighbour`` and its ``distance_km``. Ties are broken by lowest id.
    """
    # Request one extra neighbour, because an origin that is also a candidate matches itself.
    index = SpatialIndex(with_spatial_position(candidates), count + 1, leaf_size)
    pairs = index.search(
        index.searches_from(with_spatial_position(origins)), 0, ["station"]
    ).filter("neighbour != station")
    nearest = top_n_per_group(
        pairs,
        ["station"],
        [rint(col("distance_km") * 10**TIE_DECIMALS), "neighbour"],
        count,
    )
    return nearest.select("station", "neighbour", "distance_km")
