"""Each country's temperature trend after every load, from sums that are kept per load.

A trend needs only sums over a country's observations, and sums of different loads
add up.  So a load adds the sums of its own rows, and no earlier row is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratoflow.functions.timefmt import batch_start, day_offset, daytime, parse_local_time
from stratoflow.plans.warehouse import WeatherWarehouse
from stratoflow.plans.weather_docs import documents, new_warehouse
from stratoflow.plans.weather_history import TREND_AS_OF

SUMS = ["observations", "n", "x", "xx", "with_y", "y", "x_with_y", "xy"]


def trend_sums(rows: DataFrame, keys: list[str], as_of: dt.date = TREND_AS_OF) -> DataFrame:
    """What the trend needs to know of observations; ``x`` are days and ``y`` temperatures by day."""
    local = parse_local_time(F.col("location.localtime"))
    x = F.when(daytime(local), day_offset(local, as_of)).cast("long")
    placed = rows.where(F.col("country").isNotNull()).select(*keys, x.alias("x"), F.when(x.isNotNull(), F.col("current.temp_c")).alias("y"))
    known = F.when(F.col("y").isNotNull(), F.col("x"))
    sums = [F.count("*"), F.count("x"), F.sum("x"), F.sum(F.col("x") * F.col("x")), F.count("y"), F.sum("y"), F.sum(known), F.sum(known * F.col("y"))]
    return placed.groupBy(*keys).agg(*[F.coalesce(s, F.lit(0)).alias(name) for s, name in zip(sums, SUMS)])


class TrendSums:
    """The sums of a warehouse's loads, one folder for each."""

    def __init__(self, warehouse: WeatherWarehouse):
        self.spark, self.root = warehouse.spark, f"{warehouse.root}/trend_sums"

    def add(self, name: str, sums: DataFrame) -> None:
        """Keep a load's sums; a load that is repeated after a stop has them already."""
        path = f"{self.root}/load={name}"
        try:
            self.spark.read.parquet(path)
        except AnalysisException:
            sums.write.mode("overwrite").parquet(path)

    def add_batches(self, added: DataFrame, batches: list[int]) -> None:
        """Keep what landed batches add to history; each row carries its batch's start."""
        starts = self.spark.createDataFrame([(b,) for b in batches], "batch_id long").select("batch_id", batch_start("batch_id").alias("snapshot_time"))
        self.add(str(batches[0]), trend_sums(added.join(F.broadcast(starts), "snapshot_time"), ["batch_id", "country"]))

    def trends(self) -> DataFrame:
        """Per batch and country with new rows: how many, and the trend over all rows up to then."""
        so_far = Window.partitionBy("country").orderBy(F.asc_nulls_first("batch_id"))
        sums = self.spark.read.parquet(self.root).select("batch_id", "country", F.col("observations").alias("added"), *[F.sum(s).over(so_far).alias(s) for s in SUMS])
        spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")  # whole numbers, so exactly 0 on a single day
        together = F.col("xy") - F.col("x_with_y") * F.col("y") / F.when(F.col("with_y") > 0, F.col("with_y"))
        beta = together * F.col("n") / F.when(spread > 0, spread)
        return sums.where("batch_id is not null").select("batch_id", "country", "added", "observations", beta.alias("beta"))


def temperature_trend_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed batches in order and tell how each changes the countries' temperature trends."""
    warehouse = new_warehouse(spark, data_dir, "temperature_trend_by_load")
    ledger = TrendSums(warehouse)
    ledger.add("before", trend_sums(warehouse.history(), ["country"]).withColumn("batch_id", F.lit(None).cast("long")))
    warehouse.land(documents(spark, data_dir))
    warehouse.load_in_batch_order(before_append=ledger.add_batches)
    return ledger.trends()
