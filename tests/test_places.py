"""Nearest sellers and city spellings on small made-up addresses."""

from __future__ import annotations

import math
import random

from marketlens.plans import places


def kilometres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (x, y), (u, v) = (tuple(map(math.radians, p)) for p in (a, b))
    cosine = math.sin(x) * math.sin(u) + math.cos(x) * math.cos(u) * math.cos(y - v)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def test_nearest_sellers_equal_a_full_search(spark):
    # one crowded town, places all over the globe, both poles, and neighbours across the date line
    rng = random.Random(5)
    at = {f"t{i}": (rng.uniform(-23.6, -23.5), rng.uniform(-46.7, -46.6)) for i in range(40)}
    at |= {f"w{i}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(80)}
    at |= {"north": (90.0, 12.0), "south": (-90.0, 0.0), "east": (10.0, 179.99), "west": (10.0, -179.99)}
    shops = {f"s{i:03}": rng.choice(list(at)) for i in range(60)} | {f"u{i}": "east" for i in range(7)}
    geolocation = spark.createDataFrame([(z, *p) for z, p in at.items()] + [("off", 91.0, 0.0)], "zip_code_prefix string, latitude double, longitude double")
    sellers = spark.createDataFrame([*shops.items(), ("lost", "nowhere"), ("none", None)], "seller_id string, zip_code_prefix string")
    got: dict[str, list] = {}
    for r in places.nearest_sellers(geolocation, sellers).orderBy("zip_code_prefix", "seller_rank").collect():
        got.setdefault(r["zip_code_prefix"], []).append(r)
    assert set(got) == set(at)
    for zip_code, rows in got.items():
        want = sorted(kilometres(at[zip_code], at[z]) for z in shops.values())[:5]
        assert [r["seller_rank"] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(r["distance_km"] - km) < 0.01 for r, km in zip(rows, want))
    assert [r["seller_id"] for r in got["east"]] == sorted(s for s, z in shops.items() if z == "east")[:5]
    assert places.nearest_sellers(geolocation, sellers.where("seller_id = 's001'")).count() == len(at)
    assert places.nearest_sellers(geolocation, sellers.limit(0)).count() == 0


def test_city_spellings(spark):
    # misspelt on purpose
    cities = ["São Paulo "] * 5 + ["sao paulo", "sao  paulo", "saopaulo", "SAO PALO", "santos", "santa", "natal", None, "a", "b"]
    here = spark.createDataFrame([(c, "sp") for c in cities], "city string, state string")
    elsewhere = spark.createDataFrame([("santo", " RJ"), ("sao paulo", None)], "city string, state string")
    got = {(r["state"], r["spelling"]): (r["likely_city"], r["row_count"]) for r in places.city_spellings(here, elsewhere).collect()}
    paulo = {("SP", s): ("são paulo", 1) for s in ("sao paulo", "sao  paulo", "saopaulo", "sao palo")}
    assert got == paulo | {("SP", "b"): ("a", 1)}
