"""Nearest stores, closures and map markers against plain loops, on made-up rows."""

import math
import random
from collections import defaultdict

import pytest

from shelfspark.plans.store_network import nearest_stores, store_closure_impact, store_map_markers
from shelfspark.plans.stores import stores_per_city


def kilometres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, place) for place in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def nearest(store, places):
    others = {other: kilometres(places[store], place) for other, place in places.items() if other != store}
    least = min(others.values())
    return min(other for other, km in others.items() if km <= least + 1e-6), least


def test_nearest_store_matches_all_distances(spark):
    rng = random.Random(5)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(48 + rng.gauss(0, 0.02), 11 + rng.gauss(0, 0.02)) for _ in range(150)]
    # Shared positions, both sides of the date line and of the equator, the poles.
    places += [(10.0, 20.0)] * 3 + [(0.0, 179.9999), (0.0, -179.9999), (1e-7, 0.0), (-1e-7, 0.0), (90.0, 0.0), (90.0, 77.0), (-90.0, 5.0)]
    ids = rng.sample(range(1000), len(places))
    places = dict(zip(ids, places))
    rows = spark.createDataFrame([(store, *place) for store, place in places.items()], "store_id long, latitude double, longitude double")
    got = {r.store_id: (r.nearest_store_id, r.distance_km) for r in nearest_stores(rows).collect()}
    assert set(got) == set(places)
    for store in places:
        want, km = nearest(store, places)
        assert got[store][0] == want and got[store][1] == pytest.approx(km, abs=2e-6), store
    assert nearest_stores(rows.limit(1)).count() == 0 and nearest_stores(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_closures_and_markers_match_plain_loops(spark, request, folder):
    folder = request.getfixturevalue(folder)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    stores, shops = read("store_info"), defaultdict(set)
    for r in read("customer_store"):
        if r.customer_id is not None and r.store_id is not None:
            shops[r.customer_id].add(r.store_id)
    known = {r.store_id for r in stores}
    places = {r.store_id: (r.latitude, r.longitude) for r in read("store_position") if r.latitude is not None and r.longitude is not None}
    places = {store: (lat, lon) for store, (lat, lon) in places.items() if abs(lat) <= 90 and abs(lon) <= 180 and store in known}
    got = store_closure_impact(spark, folder).collect()
    assert sorted(r.store_id or -1 for r in got) == sorted(r.store_id or -1 for r in stores)
    for r in got:
        assert r.customers == sum(r.store_id in held for held in shops.values())
        assert r.sole_customers == sum(held == {r.store_id} for held in shops.values())
        want, km = nearest(r.store_id, places) if r.store_id in places else (None, None)
        assert r.nearest_store_id == want and (km is None) == (r.distance_km is None)
        assert km is None or r.distance_km == pytest.approx(km, abs=2e-6)

    cities = defaultdict(dict)
    for r in stores:
        if r.store_id in places:
            cities[r.store_city, r.store_state][r.store_id] = places[r.store_id]
    want = {}
    for r in stores_per_city(spark, folder).collect():
        held = list(cities.get((r.store_city, r.store_state), {}).values())
        if held:
            mean = [pytest.approx(sum(axis) / len(held)) for axis in zip(*held)]
            want[r.store_city, r.store_state] = (*mean, r["count"], 1.5 * r["count"], f"{r.store_city}: {r['count']} stores")
    got = store_map_markers(spark, folder).collect()
    assert len(got) == len(want) and {(r.store_city, r.store_state): tuple(r)[2:] for r in got} == want
