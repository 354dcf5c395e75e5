"""Daily sales forecasts per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.time import utc_date
from shelfspark.operators.copies import without_copies
from shelfspark.sources.tables import Tables, as_tables


def forecast_store_sales(spark: SparkSession, tables: Tables, days: int = 28) -> DataFrame:
    """Expected sales of every store on each of the ``days`` after the latest sale date.

    The forecast of a day lies between the store's mean daily sales and its mean on that weekday, over its whole
    history, which runs from its first sale date to the latest one of all stores. The more the weekdays differ beyond
    what their days scatter by, the closer it is to the weekday's mean; a short or noisy history stays near the
    store's mean. Days without sales count as zero, each sale_id once, and refunds are included.
    """
    t = as_tables(spark, tables)
    sales = t["sales_fact"].select("sale_id", "store_id", "store_sales", utc_date("sold_at").alias("sale_date"))
    latest = sales.agg(F.max("sale_date").alias("latest"))
    sold = F.coalesce(F.sum("store_sales"), F.lit(0)).cast("double").alias("sold")
    daily = without_copies(sales.where("store_id is not null"), "sale_id").groupBy("store_id", "sale_date").agg(sold)
    per_weekday = daily.groupBy("store_id", F.weekday("sale_date").alias("weekday")).agg(
        F.min("sale_date").alias("first"), F.sum("sold").alias("sold"), F.sum(F.col("sold") ** 2).alias("squares")
    )
    stores = per_weekday.groupBy("store_id").agg(
        F.min("first").alias("first"),
        F.sum("sold").alias("sold"),
        F.sum("squares").alias("squares"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "sold"))).alias("by_weekday"),
    )
    stores = stores.crossJoin(F.broadcast(latest)).withColumn("length", F.date_diff("latest", "first") + 1)

    def on_weekday(weekday) -> tuple:
        """How often the history has a weekday, and the sales on it."""
        # Days from the start of the history to the first such weekday, then one every week.
        wait = F.pmod(weekday - F.weekday("first"), F.lit(7))
        return F.greatest(F.ceil((F.col("length") - wait) / 7), F.lit(0)), F.coalesce(F.col("by_weekday")[weekday], F.lit(0.0))

    # Sums of squares as in an analysis of variance: between the weekdays, and of days around their weekday's mean.
    explained = sum(F.when(n > 0, total**2 / n).otherwise(0.0) for n, total in (on_weekday(F.lit(day)) for day in range(7)))
    between = (explained - F.col("sold") ** 2 / F.col("length")) / 6
    within = F.greatest(F.col("squares") - explained, F.lit(0.0)) / (F.col("length") - 7)
    trust = F.when((F.col("length") > 7) & (between > 0), F.greatest(1 - within / between, F.lit(0.0))).otherwise(0.0)
    ahead = F.explode(F.sequence(F.date_add("latest", 1), F.date_add("latest", days)))
    dated = stores.withColumn("trust", trust).select("*", ahead.alias("sale_date"))
    n, total = on_weekday(F.weekday("sale_date"))
    mean = F.col("sold") / F.col("length")
    forecast = mean + F.col("trust") * (F.when(n > 0, total / n).otherwise(mean) - mean)
    return dated.select("store_id", "sale_date", forecast.alias("forecast_sales"))
