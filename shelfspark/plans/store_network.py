"""Where stores stand: map markers from recorded positions, and what closing a store would mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.topk import top_k_per_group
from shelfspark.plans.stores import stores_per_city
from shelfspark.sources.tables import Tables, as_tables

EARTH_KM = 6371.0
# Stores whose distances differ by less than this, in km, are equally near.
SAME_KM = 1e-6
# Cubes around the earth's centre, in units of its radius: each size is twice the one before, from under a metre up to the whole earth.
SMALLEST_CUBE, CUBE_SIZES = 2.0**-23, 26
# The cubes' corner is shifted, so that no border follows the equator or a round meridian.
CORNER = (1.7310, 1.6180, 1.8393)
AXES = ["x", "y", "z"]
CUBE = ["size", "cube_x", "cube_y", "cube_z"]


def store_positions(t: Tables) -> DataFrame:
    """``store_id``, ``latitude`` and ``longitude`` of the stores whose position is known and possible."""
    possible = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return t["store_position"].where(possible).select("store_id", "latitude", "longitude").distinct()


def store_map_markers(spark: SparkSession, tables: Tables) -> DataFrame:
    """A marker per city and state at the mean position of its stores, sized and labelled by ``stores_per_city``.

    Cities without any known store position get no marker.
    """
    t = as_tables(spark, tables)
    stores = t["store_info"].select("store_id", "store_city", "store_state").distinct()
    places = (
        stores.join(store_positions(t), "store_id")
        .groupBy("store_city", "store_state")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    return stores_per_city(spark, t).join(places, ["store_city", "store_state"]).select(
        "store_city",
        "store_state",
        "latitude",
        "longitude",
        "count",
        (F.col("count") * 1.5).alias("radius"),
        F.concat("store_city", F.lit(": "), F.col("count").cast("string"), F.lit(" stores")).alias("popup"),
    )


def _cube(size: Column) -> list[Column]:
    """Numbers of the cube of the given size (0 is the smallest) that holds the point ``x``, ``y``, ``z``."""
    edge = F.pow(F.lit(2.0), size) * SMALLEST_CUBE
    return [F.floor((F.col(axis) + corner) / edge).alias(f"cube_{axis}") for axis, corner in zip(AXES, CORNER)]


def nearest_stores(positions: DataFrame) -> DataFrame:
    """The nearest other store of each: ``store_id``, ``nearest_store_id`` and ``distance_km`` along a great circle.

    The smallest cube that a position shares with another bounds how far its nearest one can be. All positions within
    that bound lie in the cubes of twice the size around it, so these are all that it is compared with. A remote position
    searches large cubes, but few remote positions fit into one. ``positions`` has one row per store; of equally near stores, the
    smallest id is given, and a store without any other gets no row.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = positions.select(
        "store_id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    # Of stores at one position, any other store needs the first, and they themselves need the second at most.
    first_two = top_k_per_group(points, AXES, [F.col("store_id")], 2)
    spots = first_two.groupBy(*AXES).agg(F.collect_list("store_id").alias("ids"))
    cubed = spots.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(CUBE_SIZES)))).select("*", *_cube(F.col("size")))
    shared = cubed.groupBy(*CUBE).agg(F.sum(F.size("ids")).alias("stores")).where("stores > 1").select(*CUBE)
    asked = cubed.join(shared, CUBE, "left_semi").groupBy(*AXES).agg((F.min("size") + 1).alias("size"))
    asked = asked.select("*", *_cube(F.col("size")))
    for number in CUBE[1:]:
        asked = asked.withColumn(number, F.explode(F.sequence(F.col(number) - 1, F.col(number) + 1)))
    asked = asked.select(*CUBE, *[F.col(axis).alias(f"from_{axis}") for axis in AXES])
    spot = [f"from_{axis}" for axis in AXES]
    apart, across = (
        F.sqrt(sum(F.pow(F.col(axis) + sign * F.col(f"from_{axis}"), F.lit(2)) for axis in AXES)) for sign in (-1, 1)
    )
    found = cubed.join(asked, CUBE).select(*spot, "ids", (2 * EARTH_KM * F.atan2(apart, across)).alias("km"))
    found = found.where((F.col("km") > 0) | (F.size("ids") > 1))
    nearest = found.groupBy(*spot).agg(F.min("km").alias("distance_km"))
    near = found.join(nearest, spot).where(F.col("km") <= F.col("distance_km") + SAME_KM)
    near = near.groupBy(*spot, "distance_km").agg(F.array_sort(F.flatten(F.collect_list("ids"))).alias("ids"))
    other = F.when(F.col("ids")[0] == F.col("store_id"), F.col("ids")[1]).otherwise(F.col("ids")[0])
    return points.toDF("store_id", *spot).join(near, spot).select("store_id", other.alias("nearest_store_id"), "distance_km")


def store_closure_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """For each store its customers, those who shop at no other store, and the nearest store that could serve them.

    A store without a known position, or without any other that has one, gets no nearest store.
    """
    t = as_tables(spark, tables)
    links = t["customer_store"].where("customer_id is not null and store_id is not null")
    customers = links.groupBy("store_id").agg(F.countDistinct("customer_id").alias("customers"))
    # A customer whose smallest and largest store are the same has no other.
    of_one = links.groupBy("customer_id").agg(F.min("store_id").alias("store_id"), F.max("store_id").alias("last"))
    sole = of_one.where("store_id = last").groupBy("store_id").agg(F.count("*").alias("sole_customers"))
    stores = t["store_info"].select("store_id")
    positions = store_positions(t).join(stores, "store_id", "left_semi")
    return (
        stores.join(customers, "store_id", "left")
        .join(sole, "store_id", "left")
        .join(nearest_stores(positions), "store_id", "left")
        .fillna(0, ["customers", "sole_customers"])
        .select("store_id", "customers", "sole_customers", "nearest_store_id", "distance_km")
    )
