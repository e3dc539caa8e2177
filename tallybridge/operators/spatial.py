"""Point-in-polygon as an equi-join on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    zip_with,
)

from tallybridge.functions import geojson
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup

# A point within this distance of a ring, in degrees, counts as on its boundary.
TOLERANCE = 1e-11
_MARGIN = 2 * TOLERANCE

# Minimum band (grid row) height as a multiple of the ring's average edge height, so few edges span two bands.
BAND_HEIGHT_IN_EDGES = 2

_GRID_KEY = ["cell_width", "cell_height"]


def find_covering_areas(
    points: DataFrame, areas: DataFrame, *, same: Sequence[str] = ()
) -> DataFrame:
    """Return the (`point_id`, `area_id`) pairs where a ring of the area covers the point.

    `points` has `point_id`, `x` and `y`; `areas` has `area_id` and `rings`, which are arrays of vertices.
    A ring covers its boundary and its interior under the even-odd rule. `same` lists additional
    join keys.

    Each ring is indexed in a grid sized so that it spans at most two cells horizontally, with a few edges
    per band (grid row). Large and small polygons therefore produce the same few rows per edge. Each point is
    looked up once per grid in use and tested only against the edges in its band, the only ones its ray can cross.
    """
    rings = _assign_rings_to_grids(areas)
    x, y = col("x"), col("y")
    cell_columns = {
        "cell_x": floor(x / col("cell_width")),
        "cell_y": floor(y / col("cell_height")),
    }
    probes = _assign_points_to_grids(points, rings, same).withColumns(cell_columns)
    crosses = _ray_crosses_edge()
    touches = _touches_edge()
    return (
        probes.join(_explode_edges_by_cell(rings), [*_GRID_KEY, *cell_columns, *same])
        .filter(
            x.between(col("west"), col("east")) & y.between(col("low"), col("high"))
        )
        .groupBy("point_id", "area_id", "ring_no")
        .agg((bool_or(touches) | (count_if(crosses) % 2 == 1)).alias("covers"))
        .filter("covers")
        .select("point_id", "area_id")
        .distinct()
    )


def _assign_points_to_grids(
    points: DataFrame, rings: DataFrame, same: Sequence[str]
) -> DataFrame:
    """Replicate each point once per grid that may contain a matching ring."""
    if same:
        return join_lookup(
            points, rings.select(*same, *_GRID_KEY).distinct(), same, "inner"
        )
    # Cell sizes are powers of four, so the number of grids is bounded by the range of a double.
    grids = rings.agg(collect_set(struct(*_GRID_KEY))).scalar()
    return points.withColumn("grids", grids).select(*points.columns, inline("grids"))


def _assign_rings_to_grids(areas: DataFrame) -> DataFrame:
    """Return one row per ring with its coordinates `xs` and `ys`, its bounds `west` and `east`, and its grid key."""

    def cell_size(length: Column) -> Column:
        return F.pow(4.0, ceil(log(4.0, length + _MARGIN)))

    xs, ys = geojson.split_lon_lat(col("ring"))
    rings = compute_once(
        areas.select("*", posexplode("rings").alias("ring_no", "ring")), xs=xs, ys=ys
    )
    west = array_min("xs") - _MARGIN
    east = array_max("xs") + _MARGIN
    extent = greatest(east - west, array_max("ys") - array_min("ys"))
    edge_heights = zip_with(
        "ys", _next_vertex_coordinates("ys"), lambda start, end: F.abs(end - start)
    )
    avg_edge_height = greatest(
        aggregate(edge_heights, lit(0.0), lambda acc, height: acc + height), extent
    ) / size("ys")
    return compute_once(
        rings.drop("rings", "ring"),
        west=west,
        east=east,
        cell_width=cell_size(extent),
        cell_height=cell_size(BAND_HEIGHT_IN_EDGES * avg_edge_height),
    )


def _explode_edges_by_cell(rings: DataFrame) -> DataFrame:
    """Replicate each edge, including the closing edge, to all of its ring's cells in the bands it overlaps."""

    def explode_cell_range(min_col: str, max_col: str, size_col: str) -> Column:
        return explode(
            sequence(
                floor(col(min_col) / col(size_col)), floor(col(max_col) / col(size_col))
            )
        )

    endpoints = {
        "x1": col("xs"),
        "y1": col("ys"),
        "x2": _next_vertex_coordinates("xs"),
        "y2": _next_vertex_coordinates("ys"),
    }
    return (
        rings.select(
            "*",
            inline(
                arrays_zip(*(values.alias(name) for name, values in endpoints.items()))
            ),
        )
        .drop("xs", "ys")
        .withColumns(
            {"low": least("y1", "y2") - _MARGIN, "high": greatest("y1", "y2") + _MARGIN}
        )
        .withColumn("cell_x", explode_cell_range("west", "east", "cell_width"))
        .withColumn("cell_y", explode_cell_range("low", "high", "cell_height"))
    )


def _next_vertex_coordinates(coords_col: str) -> Column:
    """Return the next vertex's coordinate for each vertex of a ring, wrapping from the last to the first."""
    return concat(F.slice(coords_col, 2, size(coords_col)), F.slice(coords_col, 1, 1))


def _ray_crosses_edge() -> Column:
    """Check whether a ray cast due east from the point crosses the edge. A shared vertex counts for one edge only."""
    return expr(
        "(y1 > y) != (y2 > y) AND x < x1 + try_divide((x2 - x1) * (y - y1), y2 - y1)"
    )


def _touches_edge() -> Column:
    dx, dy, px, py = map(expr, ("x2 - x1", "y2 - y1", "x - x1", "y - y1"))
    projection = least(
        greatest(try_divide(px * dx + py * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    return hypot(px - projection * dx, py - projection * dy) <= TOLERANCE
