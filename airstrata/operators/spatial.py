"""Exact nearest-neighbour search on the globe, without a cross join.

Coordinates are converted to 3D Cartesian points, which avoids special cases at the date line and
the poles, and indexed in a grid of cubes. Each location starts with the eight cubes its search
radius can intersect. While any cube has too many sites, the grid is subdivided, and each location
keeps only the cubes that could hold a closer site than its best so far. A dense cluster therefore
costs a few extra levels rather than one comparison per site.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    radians,
    sin,
    sqrt,
    struct,
)

from airstrata.operators.joins import lookup_join
from airstrata.sources.scratch import materialize

EARTH_RADIUS_KM = 6371
SITES_PER_CUBE = 32
SPLITS_PER_LEVEL = 4
FINEST_LEVEL = 12
ROUNDING_MARGIN_KM = 1e-6

COORDINATE_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")


def great_circle_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the haversine distance between positions in degrees; exactly 0 for the same point."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    lon_diff = F.abs(longitude - other_longitude)
    lon_term = (
        _cos_latitude(latitude)
        * _cos_latitude(other_latitude)
        * haversine(least(lon_diff, 360 - lon_diff))
    )
    half_chord = sqrt(haversine(F.abs(latitude - other_latitude)) + lon_term)
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def with_nearest_site(
    locations: DataFrame, sites: DataFrame, reach_km: float
) -> DataFrame:
    """Add the nearest ``site`` within ``reach_km`` and its ``distance_km``, or nulls if none.

    Both DataFrames have ``latitude`` and ``longitude``. Ties are broken by the smallest ``site``.
    """

    def cube_index(point: list[Column], level: int) -> Column:
        scale = SPLITS_PER_LEVEL**level
        return array(*(floor(coord / (2 * reach_km) * scale) for coord in point)).alias(
            "cube"
        )

    coords = [col("point")[axis] for axis in AXES]
    sites = materialize(
        _with_cartesian_point(
            sites.groupBy(*COORDINATE_COLUMNS).agg(F.min("site").alias("site"))
        )
    )
    all_levels = posexplode(
        array(*(cube_index(coords, level) for level in range(FINEST_LEVEL)))
    )
    occupancy = (
        sites.select(all_levels.alias("level", "cube")).groupBy("level", "cube").count()
    )
    dense_cubes = occupancy.filter(col("count") > SITES_PER_CUBE)
    depth = dense_cubes.agg(F.max("level") + 1).first()[0] or 0

    corners = itertools.product(
        *((coord - reach_km, coord + reach_km) for coord in coords)
    )
    nearby_cubes = explode(array(*(cube_index(list(corner), 0) for corner in corners)))
    candidates = _with_cartesian_point(
        locations.select(*COORDINATE_COLUMNS).distinct()
    ).withColumn("cube", nearby_cubes)
    for level in range(depth):
        child_cubes = sites.groupBy(
            cube_index(coords, level), cube_index(coords, level + 1).alias("finer_cube")
        ).agg(
            F.min("point").alias("witness"),
            struct(
                *(F.min(value).alias(axis) for axis, value in zip(AXES, coords))
            ).alias("low"),
            struct(
                *(F.max(value).alias(axis) for axis, value in zip(AXES, coords))
            ).alias("high"),
        )
        candidates = _refine_candidate_cubes(candidates, child_cubes, reach_km)

    site_position = [col(name).alias(f"site_{name}") for name in COORDINATE_COLUMNS]
    distance = great_circle_km(
        *map(col, [*COORDINATE_COLUMNS, "site_latitude", "site_longitude"])
    )
    sites_by_cube = sites.select(cube_index(coords, depth), "site", *site_position)
    nearest = (
        lookup_join(candidates, sites_by_cube, ["cube"], "inner")
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= reach_km)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min(struct("distance_km", "site")).alias("nearest"))
    )
    return lookup_join(locations, nearest, COORDINATE_COLUMNS).select(
        *locations.columns, "nearest.site", "nearest.distance_km"
    )


def _refine_candidate_cubes(
    candidates: DataFrame, child_cubes: DataFrame, reach_km: float
) -> DataFrame:
    """Replace each location's cubes with the child cubes that may contain its nearest site."""

    def euclidean_km(offsets: list[Column]) -> Column:
        return sqrt(sum(offset * offset for offset in offsets))

    point, low, high, sample_point = map(col, ["point", "low", "high", "witness"])
    lower_bound = euclidean_km(
        [
            greatest(low[axis] - point[axis], point[axis] - high[axis], lit(0))
            for axis in AXES
        ]
    )
    upper_bound = euclidean_km([sample_point[axis] - point[axis] for axis in AXES])
    return (
        lookup_join(candidates, child_cubes, ["cube"], "inner")
        .filter(lower_bound <= reach_km)
        .withColumn(
            "nearest_seen",
            F.min(upper_bound).over(Window.partitionBy(*COORDINATE_COLUMNS)),
        )
        .filter(lower_bound <= col("nearest_seen") + ROUNDING_MARGIN_KM)
        .select(*COORDINATE_COLUMNS, "point", col("finer_cube").alias("cube"))
    )


def _with_cartesian_point(df: DataFrame) -> DataFrame:
    latitude = col("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_KM * _cos_latitude(latitude)
    z = EARTH_RADIUS_KM * sin(radians(latitude))
    point = (xy_radius * cos(longitude), xy_radius * sin(longitude), z)
    return df.withColumn(
        "point", struct(*(v.alias(axis) for v, axis in zip(point, AXES)))
    )


def _cos_latitude(latitude: Column) -> Column:
    """Return the cosine of a latitude in degrees, computed to be exactly 0 at the poles."""
    return sin(radians(90 - F.abs(latitude)))
