"""The nearest place on the sphere, by a join over cells that widens until the answer is certain.

Positions become points of the unit sphere in space, so neither the 180th meridian nor the poles
are special. Space is cut into cubes: whatever lies within one edge of a point is in its own cube
or one of the 26 around it. A point that finds nothing that near looks again in larger cubes, so
only remote points meet many others, and no two tables are ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
FIRST_EDGE = 1 / 512  # of the earth's radius, about 12 km
WIDER = 4
AXES = ("x", "y", "z")


def valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def on_sphere(lat: str = "lat", lon: str = "lon") -> list[Column]:
    """The position as ``x``, ``y`` and ``z``; equal places have exactly equal ones."""
    around = F.radians(F.when(F.col(lon) == -180, 180.0).otherwise(F.col(lon)))
    across = F.when(F.abs(lat) == 90, 0.0).otherwise(F.cos(F.radians(lat)))
    return [(across * F.cos(around)).alias("x"), (across * F.sin(around)).alias("y"), F.sin(F.radians(lat)).alias("z")]


def _length(sign: int) -> Column:
    """Length of the sum or difference of two points."""
    return F.sqrt(sum(F.pow(F.col(a) + sign * F.col(f"{a}_to"), F.lit(2.0)) for a in AXES))


def nearest(places: DataFrame, targets: DataFrame, first_edge: float = FIRST_EDGE) -> DataFrame:
    """For each place the nearest target: ``id``, ``nearest_id`` and ``distance_km``.

    Both tables have ``id``, ``lat`` and ``lon``. At equal distance (to the micrometre, below
    which doubles are noise) the smallest id wins. Rows without a valid position take no part;
    without targets there are no rows. Places and targets at one position are looked up once.
    """
    places = places.where(valid_position()).select("id", *on_sphere())
    targets = (targets.where(valid_position()).select("id", *on_sphere()).groupBy(*AXES).agg(F.min("id").alias("nearest_id"))
               .withColumnsRenamed({a: f"{a}_to" for a in AXES}).checkpoint())
    left, found, edge = places.select(*AXES).distinct().checkpoint(), None, first_edge
    while not left.isEmpty():
        def cell(column: str, edge: float = edge) -> Column:
            return F.floor(F.col(column) / edge)

        around = left
        for a in AXES:
            around = around.select("*", F.explode(F.sequence(cell(a) - 1, cell(a) + 1)).alias(f"cell_{a}"))
        met = around.join(targets.select("*", *(cell(f"{a}_to").alias(f"cell_{a}") for a in AXES)), [f"cell_{a}" for a in AXES])
        km = F.round(2 * EARTH_KM * F.atan2(_length(-1), _length(1)), 9)
        best = (met.select(*AXES, _length(-1).alias("chord"), F.struct(km.alias("distance_km"), "nearest_id").alias("to"))
                .groupBy(*AXES).agg(F.min("to").alias("to"), F.min("chord").alias("chord")))
        # Nothing outside the cubes is nearer than an edge; cubes of twice the radius hold everything.
        best = best.where((F.col("chord") < edge) | F.lit(edge >= 2)).select(*AXES, "to.*").checkpoint()
        found = best if found is None else found.union(best)
        left = left.join(best, list(AXES), "left_anti").checkpoint() if edge < 2 else left.limit(0)
        edge = min(edge * WIDER, 2.0) if edge < 2 else edge
    found = best_of_none(places) if found is None else found
    return places.join(found, list(AXES)).select("id", "nearest_id", "distance_km")


def best_of_none(places: DataFrame) -> DataFrame:
    """No answers, for a table without any position."""
    return places.select(*AXES, F.col("id").alias("nearest_id"), F.lit(0.0).alias("distance_km")).limit(0)
