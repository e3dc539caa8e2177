"""Org unit geometry. Coordinates are treated as planar, and polygons keep only their outer ring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, array_size, col, flatten, when

from tallybridge.functions import geojson, variants
from tallybridge.operators.expand import compute_once, with_parsed_json
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.spatial import find_covering_areas
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import checkpoint, resolve_output_folder
from tallybridge.storage.tables import Table


def with_parsed_geometry(units: DataFrame) -> DataFrame:
    """Add `geometry_type`, the outer `rings` and `n_holes_dropped`; all are null if `geometry` is unusable."""
    document = col("document")
    polygons = col("polygons")
    with_type = compute_once(
        with_parsed_json(units, "geometry"),
        declared_type=variants.get_string(document, "type"),
    )
    coordinates = variants.get_path(document, "coordinates")
    parsed = compute_once(
        with_type, polygons=geojson.parse_polygons(col("declared_type"), coordinates)
    )
    return parsed.select(
        *units.columns,
        when(polygons.isNotNull(), col("declared_type")).alias("geometry_type"),
        geojson.outer_rings(polygons).alias("rings"),
        (array_size(flatten(polygons)) - array_size(polygons)).alias("n_holes_dropped"),
    )


def geometry_to_geojson() -> Column:
    """Serialize the parsed geometry as GeoJSON, or return null if it is unusable."""
    return geojson.to_geojson(col("geometry_type"), col("rings"))


def unit_geometry_outlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each unit's outline to `unit_outlines` as GeoJSON, and return a summary of its parsed geometry."""
    units = read_table(spark, data_dir, "org_units").filter(col("geometry").isNotNull())
    positions = flatten("rings")
    lon, lat = geojson.split_lon_lat(positions)
    outlines = with_parsed_geometry(units).select(
        "unit_id",
        col("geometry_type").isNotNull().alias("usable"),
        "geometry_type",
        when(col("geometry_type") == "Point", 0)
        .otherwise(array_size("rings"))
        .alias("n_polygons"),
        array_size(positions).alias("n_positions"),
        "n_holes_dropped",
        array_min(lon).alias("min_lon"),
        array_min(lat).alias("min_lat"),
        array_max(lon).alias("max_lon"),
        array_max(lat).alias("max_lat"),
        geometry_to_geojson().alias("geometry"),
    )
    return (
        Table(resolve_output_folder(spark, output_dir) / "unit_outlines")
        .replace(outlines)
        .drop("geometry")
    )


def facility_covering_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all areas that cover each point, at any hierarchy level."""
    shapes = _read_shapes(spark, data_dir)
    area_levels = shapes.selectExpr(
        "unit_id AS area_id", "hierarchy_level AS area_level"
    )
    point_area_pairs = find_covering_areas(
        _points(shapes).drop("parent_id"), _select_polygons(shapes)
    )
    return join_lookup(point_area_pairs, area_levels, "area_id").selectExpr(
        "point_id AS unit_id", "area_id", "area_level"
    )


def facility_inside_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each point lies within its parent's boundary, to find misplaced facilities."""
    shapes = _read_shapes(spark, data_dir)
    points = _points(shapes)
    covered_points = find_covering_areas(
        points,
        _select_polygons(shapes).withColumn("parent_id", col("area_id")),
        same=["parent_id"],
    )
    parents = shapes.selectExpr(
        "unit_id AS parent_id", "(geometry_type != 'Point') IS TRUE AS has_boundary"
    )
    containment_status = (
        when(col("has_boundary").isNull(), "no_parent")
        .when(~col("has_boundary"), "no_boundary")
        .when(col("area_id").isNotNull(), "inside")
        .otherwise("outside")
    )
    return (
        join_lookup(points, parents, "parent_id")
        .join(covered_points, "point_id", "left")
        .select(
            col("point_id").alias("unit_id"),
            "parent_id",
            containment_status.alias("verdict"),
        )
    )


def _read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = with_parsed_geometry(read_table(spark, data_dir, "org_units"))
    return checkpoint(
        parsed.select(
            "unit_id", "parent_id", "hierarchy_level", "geometry_type", "rings"
        )
    )


def _points(shapes: DataFrame) -> DataFrame:
    points = shapes.filter(col("geometry_type") == "Point")
    return points.selectExpr(
        "unit_id AS point_id", "parent_id", "rings[0][0][0] AS x", "rings[0][0][1] AS y"
    )


def _select_polygons(shapes: DataFrame) -> DataFrame:
    return shapes.filter(col("geometry_type") != "Point").selectExpr(
        "unit_id AS area_id", "rings"
    )
