"""Convert GeoJSON points and polygons to and from nested arrays of doubles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, exists, isnull, size, transform, when

from tallybridge.functions import variants
from tallybridge.functions.expressions import bind
from tallybridge.functions.json_text import make_struct, serialize


def parse_polygons(geometry_type: Column, coordinates: Column) -> Column:
    """Parse any supported geometry into MultiPolygon nesting: polygons, rings, positions, numbers.

    A Point becomes one ring with one position. The result is null if the type is unsupported, the
    nesting does not match the type, any array is empty, or a position has fewer than two numbers.
    """
    parse_position = _array_parser(variants.number, at_least=2)
    parse_polygon = _array_parser(_array_parser(parse_position))
    return (
        when(
            geometry_type == "Point",
            _wrap_in_arrays(parse_position(coordinates), depth=3),
        )
        .when(
            geometry_type == "Polygon",
            _wrap_in_arrays(parse_polygon(coordinates), depth=1),
        )
        .when(
            geometry_type == "MultiPolygon", _array_parser(parse_polygon)(coordinates)
        )
    )


def outer_rings(polygons: Column) -> Column:
    """Return the first (exterior) ring of each polygon."""
    return transform(polygons, lambda rings: rings[0])


def split_lon_lat(positions: Column) -> tuple[Column, Column]:
    """Split an array of positions into arrays of longitudes and latitudes."""
    return transform(positions, lambda position: position[0]), transform(
        positions, lambda position: position[1]
    )


def to_geojson(geometry_type: Column, rings: Column) -> Column:
    """Serialize outer rings as GeoJSON of the given type; null if the type is null."""

    def serialize_geometry(coordinates: Column) -> Column:
        return serialize(make_struct(type=geometry_type, coordinates=coordinates))

    return (
        when(geometry_type == "Point", serialize_geometry(rings[0][0]))
        .when(geometry_type == "Polygon", serialize_geometry(rings))
        .when(
            geometry_type == "MultiPolygon",
            serialize_geometry(transform(rings, lambda ring: array(ring))),
        )
    )


def _array_parser(
    parse_element: Callable[[Column], Column], at_least: int = 1
) -> Callable[[Column], Column]:
    """Build an array parser that returns null if the array is too short or any element parses to null."""

    def validate(items: Column) -> Column:
        return when((size(items) >= at_least) & ~exists(items, isnull), items)

    return lambda value: bind(
        transform(variants.elements(value), lambda element: parse_element(element)),
        validate,
    )


def _wrap_in_arrays(value: Column, depth: int) -> Column:
    def wrap(inner: Column) -> Column:
        nested = inner
        for _ in range(depth):
            nested = array(nested)
        return when(inner.isNotNull(), nested)

    return bind(value, wrap)
