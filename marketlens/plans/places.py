"""Where customers and sellers are: the sellers nearest to a zip prefix, and misspelt cities."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.fulfilment import EARTH_RADIUS_KM, distance_km

#: Cells halve in width from level to level: level 0 is one cell around the earth, the last about 3 km wide.
LEVELS = 14
CELL = ["level", "i", "j", "k"]


def _cell(level: Column) -> list[Column]:
    """The cell of a level that holds a point of the unit sphere."""
    return [F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level - 2)).alias(c) for axis, c in zip("xyz", CELL[1:])]


def _at_every_level(points: DataFrame) -> DataFrame:
    leveled = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    return leveled.select("*", *_cell(F.col("level")))


def nearest_sellers(geolocation: DataFrame, sellers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sellers closest to each zip prefix, nearest first, ties by seller_id.

    A zip prefix lies at the median of its points; points off the globe do not count, and sellers
    without a located zip prefix drop out.  With fewer than ``n`` sellers, all are listed.

    Cells in space stand in for a comparison of all places with all sellers.  If ``n`` sellers share a
    place's cell, the nearest ``n`` are no farther than the cell's diagonal, and so lie in the 27 cells
    of twice that width around the place.  Each place takes the smallest such cell: places in a city
    look around a few streets, remote ones around a region.  Of sellers in one zip prefix, the first
    ``n`` are enough.
    """
    on_globe = geolocation.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    lat, lon = F.radians("lat"), F.radians("lon")
    places = on_globe.groupBy("zip_code_prefix").agg(F.median("latitude").alias("lat"), F.median("longitude").alias("lon")).select(
        "*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    first = Window.partitionBy("zip_code_prefix").orderBy("seller_id")
    shops = (
        sellers.select("seller_id", "zip_code_prefix").dropDuplicates()
        .withColumn("position", F.row_number().over(first)).where(F.col("position") <= n)
        .join(places, "zip_code_prefix")
        .select("seller_id", F.col("lat").alias("seller_lat"), F.col("lon").alias("seller_lon"), "x", "y", "z")
    )
    shops = _at_every_level(shops).drop("x", "y", "z")
    full = shops.groupBy(*CELL).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= n)
    widths = (
        _at_every_level(places).join(full, CELL, "left").groupBy("zip_code_prefix", "lat", "lon", "x", "y", "z")
        .agg(F.greatest(F.coalesce(F.max(F.when(F.col("held").isNotNull(), F.col("level"))), F.lit(0)) - 1, F.lit(0)).alias("level"))
    )
    around = widths.select("zip_code_prefix", "lat", "lon", "level", *_cell(F.col("level")))
    for axis in CELL[1:]:
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    nearest = Window.partitionBy("zip_code_prefix").orderBy("distance_km", "seller_id")
    return (
        around.join(shops, CELL)
        .select("zip_code_prefix", "seller_id",
                distance_km(F.col("lat"), F.col("lon"), F.col("seller_lat"), F.col("seller_lon")).alias("distance_km"))
        .withColumn("seller_rank", F.row_number().over(nearest)).where(F.col("seller_rank") <= n)
        .select("zip_code_prefix", "seller_rank", "seller_id", "distance_km")
    )


NEAREST_SELLERS_SQL = f"""
WITH g AS (SELECT zip_code_prefix AS zip, radians(median(CAST(latitude AS DOUBLE))) AS lat,
                  radians(median(CAST(longitude AS DOUBLE))) AS lon
           FROM geolocation WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1),
d AS (SELECT a.zip, seller_id, 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
             + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
      FROM g a, sellers s JOIN g b ON b.zip = s.zip_code_prefix)
SELECT zip, CAST(row_number() OVER (PARTITION BY zip ORDER BY km, seller_id) AS INT) AS seller_rank, seller_id, km
FROM d QUALIFY seller_rank <= 5
"""


def _accented_letters() -> dict[str, str]:
    """Lower-case Latin letters with accents, and the letters beneath them."""
    plain = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
    return {letter: base for letter, base in plain.items() if letter != base and "a" <= base <= "z"}


def _without_accents(text: str) -> Column:
    letters = _accented_letters()
    joined = F.translate(F.col(text), "".join(letters), "".join(letters.values()))
    return F.regexp_replace(joined, "[\\u0300-\\u036f]", "")


def city_spellings(*addresses: DataFrame) -> DataFrame:
    """For each spelling of a city, the most frequent one in its state that differs in one character at most.

    ``addresses`` are tables with ``city`` and ``state``; case, surrounding blanks and accents do not
    tell spellings apart.  Only spellings with a more frequent counterpart are returned; of equally
    frequent ones the first in character order counts as the right one.

    Two words that differ in one character share a form with one character left out, so words meet
    through these forms, and few share one.  Each word without accents stands for all its accented forms.
    """
    rows = None
    for table in addresses:
        part = table.select(F.upper(F.trim("state")).alias("state"), F.lower(F.trim("city")).alias("spelling")).dropna()
        rows = part if rows is None else rows.unionAll(part)
    spellings = rows.groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("row_count")).withColumn("plain", _without_accents("spelling"))
    first = F.min(F.struct((-F.col("row_count")).alias("order"), "spelling")).alias("best")
    shorter = F.transform(F.sequence(F.lit(1), F.length("plain") + 1), lambda i: F.concat(
        F.substring(F.col("plain"), F.lit(1), i - 1), F.substring(F.col("plain"), i + 1, F.length("plain"))
    ))
    words = spellings.groupBy("state", "plain").agg(first).withColumn("form", F.explode(F.array_distinct(shorter)))
    others = words.select("state", "form", F.col("plain").alias("other"), F.col("best").alias("other_best"))
    likely = (
        words.join(others, ["state", "form"]).where(F.levenshtein("plain", "other") <= 1)
        .groupBy("state", "plain").agg(F.min("other_best").getField("spelling").alias("likely_city"))
    )
    return spellings.join(likely, ["state", "plain"]).where("spelling <> likely_city").select("state", "spelling", "likely_city", "row_count")


CITY_SPELLINGS_SQL = """
WITH a AS (SELECT state, city FROM customers UNION ALL SELECT state, city FROM sellers UNION ALL SELECT state, city FROM geolocation),
s AS (SELECT upper(trim(state)) AS state, lower(trim(city)) AS spelling, count(*) AS n
      FROM a WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2)
SELECT x.state, x.spelling, arg_min(y.spelling, (-y.n, y.spelling)) AS likely_city, any_value(x.n) AS row_count
FROM s x JOIN s y ON x.state = y.state AND (y.n > x.n OR y.n = x.n AND y.spelling < x.spelling)
     AND levenshtein(strip_accents(x.spelling), strip_accents(y.spelling)) <= 1
GROUP BY 1, 2
"""
