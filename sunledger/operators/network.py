"""Spatial analysis of the station network: site clustering, nearest neighbours and grid interpolation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from sunledger.functions.dates import in_months
from sunledger.functions.geo import (
    arc_degrees,
    chord_km,
    distance_weighted_mean,
    great_circle_km,
    has_valid_coordinates,
)
from sunledger.functions.values import correlation
from sunledger.operators.components import connected_components
from sunledger.operators.feed import DAY_KEY
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.spatial_index import (
    FINEST_LEVEL,
    LEAF_SIZE,
    SpatialIndex,
    cell_edge_km,
    cell_id,
    max_distance_to_box,
    min_distance_to_box,
    enclosing_cell,
    grid_step,
    with_spatial_position,
    nearest_stations,
)
from sunledger.workspace import checkpoint_to_shared_folder

SITE_RADIUS_KM = 0.5
MAP_RADIUS_KM = 150
MAP_POINTS_PER_DEGREE = 2


def nearest_measuring_stations(stations: DataFrame) -> DataFrame:
    """For each station with valid coordinates, return the nearest other station with instruments, or null if none."""
    pairs = nearest_stations(stations, stations.filter("solar"), 1)
    elevations = stations.selectExpr(
        "station AS neighbour", "bigint(elevation) AS their_elevation"
    )
    return (
        stations.filter(has_valid_coordinates())
        .join(
            skew_safe_join(
                pairs, elevations, "neighbour", "inner", spread_by="station"
            ),
            "station",
            "left",
        )
        .selectExpr(
            "station",
            "neighbour AS nearest",
            "distance_km",
            "their_elevation - elevation AS elevation_diff",
        )
    )


def _linked_cell_pairs(
    points: DataFrame, level: int, radius_km: float, leaf_size: int
) -> DataFrame:
    """Return the (``home``, ``target``) cell pairs at ``level`` with stations within ``radius_km`` of each other."""
    index = SpatialIndex(points, 1, leaf_size)
    query_points = points.dropDuplicates(["latitude", "longitude"])
    for axis in ("x", "y", "z"):
        low, high = (
            grid_step(f"{axis} {sign} {radius_km}D", level - 1) for sign in "-+"
        )
        query_points = query_points.withColumn(
            f"{axis}_step", expr(f"explode(sequence({low}, {high}))")
        )
    candidates = checkpoint_to_shared_folder(
        query_points.withColumn("parent", cell_id(level - 1))
        .join(index.cells(level), "parent")
        .filter(expr("cell > home") & (min_distance_to_box() <= radius_km))
        .withColumn("wholly", max_distance_to_box() < chord_km(radius_km))
        .selectExpr(*points.columns, "cell AS target", "wholly")
    )
    # In dense areas, most cell pairs need no search because one station's radius covers the entire target cell.
    confirmed_pairs = candidates.filter("wholly").select("home", "target").distinct()
    queries = (
        candidates.filter("NOT wholly")
        .join(confirmed_pairs, ["home", "target"], "left_anti")
        .selectExpr(
            *points.columns, "target", "target AS cell", f"{radius_km}D AS radius"
        )
    )
    matches = index.search(queries, level, ["station", "target"]).filter(
        col("distance_km") <= radius_km
    )
    return confirmed_pairs.unionByName(matches.select("home", "target").distinct())


def assign_sites(
    stations: DataFrame, radius_km: float = SITE_RADIUS_KM, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Assign each station a ``site``: the lowest station id reachable in hops of at most ``radius_km``.

    All stations in a cell whose diagonal is within the radius are connected, so the graph uses cells as
    nodes. This keeps it sparse even where thousands of stations are co-located.
    """
    eligible_levels = [
        level
        for level in range(1, FINEST_LEVEL + 1)
        if 2 * cell_edge_km(level) <= radius_km
    ]
    if not eligible_levels:
        raise ValueError(
            f"the radius must be at least {2 * cell_edge_km(FINEST_LEVEL)} km"
        )
    points = with_spatial_position(stations).withColumn(
        "home", enclosing_cell("finest_cell", eligible_levels[0])
    )

    # Partition and sort by region to co-locate the edges of most components.
    region = enclosing_cell("home", max(eligible_levels[0] - 4, 0))
    edges = (
        _linked_cell_pairs(points, eligible_levels[0], radius_km, leaf_size)
        .repartition(region)
        .sortWithinPartitions(region)
    )
    roots = connected_components(edges).withColumnRenamed("node", "home")
    members = skew_safe_join(
        points, roots, "home", "left", spread_by="station"
    ).selectExpr("station", "coalesce(root, home) AS root")
    sites = members.groupBy("root").agg(
        expr("min(station) AS site"), expr("count(*) AS site_size")
    )
    colocated = skew_safe_join(
        members,
        checkpoint_to_shared_folder(sites.filter("site_size > 1")),
        "root",
        "inner",
        spread_by="station",
    )
    return stations.join(colocated, "station", "left").selectExpr(
        "station",
        "coalesce(site, station) AS site",
        "coalesce(site_size, 1L) AS site_size",
    )


def _reporting_neighbours(
    days: DataFrame, stations: DataFrame, num_neighbours: int
) -> DataFrame:
    reporting_stations = stations.join(
        days.select("station").distinct(), "station", "left_semi"
    )
    return nearest_stations(reporting_stations, reporting_stations, num_neighbours)


def _as_neighbour(days: DataFrame) -> DataFrame:
    return days.selectExpr("station AS neighbour", "obs_date", "total AS their_total")


def neighbour_correlation(
    days: DataFrame, stations: DataFrame, num_neighbours: int = 3
) -> DataFrame:
    """Correlate each station's totals for complete days with those of its nearest reporting neighbours."""
    days = checkpoint_to_shared_folder(days.select(*DAY_KEY, "total"))
    paired_days = (
        _reporting_neighbours(days, stations, num_neighbours)
        .join(days, "station")
        .join(_as_neighbour(days), ["neighbour", "obs_date"], "left")
        .withColumn("total", expr("IF(their_total IS NULL, NULL, total)"))
    )
    return paired_days.groupBy("station", "neighbour", "distance_km").agg(
        count("total").alias("n_days"),
        correlation("total", "their_total").alias("correlation"),
    )


def neighbour_estimates(
    days: DataFrame, stations: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Estimate each station's daily total from its nearest reporting neighbours, alongside its actual total, if any."""
    days = checkpoint_to_shared_folder(days.select(*DAY_KEY, "total"))
    pairs = _reporting_neighbours(days, stations, num_neighbours)
    estimates = (
        skew_safe_join(
            pairs, _as_neighbour(days), "neighbour", "inner", spread_by="station"
        )
        .groupBy(*DAY_KEY)
        .agg(
            expr("int(count(*)) AS n_neighbours"),
            distance_weighted_mean("their_total").alias("estimate"),
        )
    )
    return estimates.join(days, list(DAY_KEY), "left")


def winter_map(
    days: DataFrame, stations: DataFrame, radius_km: float = MAP_RADIUS_KM
) -> DataFrame:
    """Interpolate mean daily winter totals onto the grid points within ``radius_km`` of any station.

    Grid points are generated around each station, so the full grid is never materialised or joined.
    """
    winter_means = (
        days.filter(in_months("obs_date"))
        .groupBy("station")
        .agg(avg("total").alias("value"))
    )
    coordinates = stations.filter(has_valid_coordinates()).selectExpr(
        "station", "double(latitude) AS lat", "double(longitude) AS lon"
    )

    points_per_deg = MAP_POINTS_PER_DEGREE
    radius_deg = f"{arc_degrees(radius_km)}D"
    grid_rows = (
        f"sequence(greatest(floor((lat - {radius_deg}) * {points_per_deg}), {1 - 90 * points_per_deg}),"
        f" least(ceil((lat + {radius_deg}) * {points_per_deg}), {90 * points_per_deg - 1}))"
    )
    # Half-width of the search circle in longitude. Around a pole it covers every longitude exactly once.
    half_width = f"IF(abs(lat) + {radius_deg} < 89.9, degrees(asin(sin(radians({radius_deg})) / cos(radians(lat)))), 180D)"
    grid_columns = f"sequence(west, least(ceil((lon + width) * {points_per_deg}), west + {360 * points_per_deg - 1}))"
    grid_points = (
        winter_means.join(coordinates, "station")
        .selectExpr(
            "*",
            f"{half_width} AS width",
            f"floor((lon - width) * {points_per_deg}) AS west",
        )
        .selectExpr("*", f"explode({grid_rows}) AS grid_row")
        .selectExpr("*", f"explode({grid_columns}) AS grid_column")
        .withColumns(
            {
                "latitude": expr(f"grid_row / {points_per_deg}"),
                "longitude": expr(
                    f"pmod(grid_column + {180 * points_per_deg}, {360 * points_per_deg}) / {points_per_deg} - 180"
                ),
            }
        )
        .withColumn(
            "distance_km", great_circle_km("lat", "lon", "latitude", "longitude")
        )
    )
    return (
        grid_points.filter(col("distance_km") <= radius_km)
        .groupBy("latitude", "longitude")
        .agg(
            count("*").alias("n_stations"),
            distance_weighted_mean("value").alias("mean_total"),
        )
    )
