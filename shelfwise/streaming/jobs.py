"""Structured Streaming jobs over the growing ledger, bills and order feed.

* :func:`stream_stock` keeps a live balance per batch from the movement ledger. Every
  movement must count, however late, so the aggregation has no watermark; the state is
  one row per batch.
* :func:`stream_sales` keeps tumbling hourly or daily sales totals from bills, with a
  watermark of bounded lateness so finished windows leave the state store.
  Each window is published once, when the watermark has passed it.
* :func:`stream_post_orders` posts sale requests as they arrive. An order spans several
  medicines, so per-key state cannot admit it atomically; each micro-batch is posted as a
  batch job inside ``foreachBatch`` and published as one version of a shop folder, which
  notes the batch's number so a retried batch is skipped.

Each job publishes per trigger into a folder of its own and keeps its progress in a
checkpoint folder; restarting with the same folders continues from the last completed
trigger. Current totals are read from the state that Spark keeps there, which does not grow
with the number of triggers. ``drain`` runs a job until its source is exhausted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, money
from shelfwise.plans import posting
from shelfwise.session import file_system
from shelfwise.sources import versions
from shelfwise.sources.tables import ALL_SCHEMAS, OUTCOME_SCHEMAS, table_path

GRAINS = {"hour": "1 hour", "day": "1 day"}


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, path = file_system(spark, path)
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def source_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's Parquet files read as a stream under the table's fixed schema.

    A table stored as a folder of files is watched as that folder; a table stored as a
    single file is watched in its parent folder through a file-name filter.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _epoch_writer(out_dir: str):
    """foreachBatch sink that writes each trigger's rows under ``epoch=<id>``, replacing
    a half-written folder of the same trigger on retry."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/epoch={epoch_id}")
    return write


def current_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame | None:
    """The groups a windowed or grouped stream holds now: ``key`` and ``value``; None before it ran."""
    fs, state = file_system(spark, f"{checkpoint_dir}/state")
    return spark.read.format("statestore").load(checkpoint_dir) if fs.exists(state) else None


def drain(query) -> None:
    """Wait until a query started with an available-now trigger has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- stock balances

STOCK_SCHEMA = "batch_id bigint, balance bigint, movements bigint, last_movement_at timestamp_ntz"


def stock_balances(movements: DataFrame) -> DataFrame:
    """Balance, movement count and latest movement time per batch (null batches skipped)."""
    return (movements.where(F.col("batch_id").isNotNull())
            .groupBy("batch_id")
            .agg(F.sum("quantity_change").alias("balance"), F.count(F.lit(1)).alias("movements"),
                 F.max("created_at").alias("last_movement_at")))


def start_stream_stock(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files: int | None = None):
    """Start the live-balance query; each trigger publishes the batches it changed."""
    movements = source_stream(spark, root, "stock_movements", max_files)
    writer = (stock_balances(movements).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_epoch_writer(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_stock(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Current balance of every batch seen so far."""
    state = current_state(spark, checkpoint_dir)
    if state is None:
        return spark.createDataFrame([], STOCK_SCHEMA)
    return state.select("key.batch_id", F.col("value")["sum"].alias("balance"), F.col("value")["count"].alias("movements"),
                        F.col("value")["max"].alias("last_movement_at"))


# ---------------------------------------------------------------- sales windows

SALES_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, sales decimal(18,2), bills bigint"


def sales_windows(bills: DataFrame, grain: str = "hour", lateness: str = "1 hour") -> DataFrame:
    """Tumbling UTC windows of bill totals with a watermark of ``lateness``.

    Stored times are UTC without a zone; the watermark needs a zoned timestamp, so the
    session must run in UTC (see :func:`shelfwise.session.build_session`).
    """
    at = F.col("created_at").cast("timestamp")
    return (bills.withColumn("_at", at)
            .withWatermark("_at", lateness)
            .groupBy(F.window("_at", GRAINS[grain]).alias("w"))
            .agg(F.sum(money("total_amount")).cast(MONEY).alias("sales"),
                 F.count(F.lit(1)).alias("bills"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "sales", "bills"))


def start_stream_sales(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                       grain: str = "hour", lateness: str = "1 hour", available_now: bool = True,
                       max_files: int | None = None):
    """Start the windowed sales query; each window is written once, when it is finished."""
    bills = source_stream(spark, root, "bills", max_files)
    writer = (sales_windows(bills, grain, lateness).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finished_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Windows that no further bill can change."""
    fs, folder = file_system(spark, out_dir)
    return spark.read.schema(SALES_SCHEMA).parquet(out_dir) if fs.exists(folder) else spark.createDataFrame([], SALES_SCHEMA)


def published_sales(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """All windows so far: the finished ones, and the running totals of those still open."""
    finished, state = finished_sales(spark, out_dir), current_state(spark, checkpoint_dir)
    if state is None:
        return finished
    start, end = (F.col(f"key.window.{c}").cast("timestamp_ntz") for c in ("start", "end"))
    return finished.unionByName(state.select(
        start.alias("window_start"), end.alias("window_end"),
        F.col("value")["sum"].cast(MONEY).alias("sales"), F.col("value")["count"].alias("bills")))


# ---------------------------------------------------------------- posting orders

def start_stream_post_orders(spark: SparkSession, root: str, shop_dir: str, checkpoint_dir: str,
                             available_now: bool = True, max_files: int | None = None):
    """Start posting orders as they arrive.

    Each trigger keeps the first copy of every order id without an outcome, then posts them
    in (received_at, order_id) order, each judged on the UTC date it arrived, against the
    newest version of the shop. All it writes becomes visible as the next version.
    """
    def post_batch(batch: DataFrame, epoch_id: int) -> None:
        shop = versions.open_shop(spark, root, shop_dir)
        if shop.notes.get("epoch", -1) >= epoch_id:
            return
        first = Window.partitionBy("order_id").orderBy("received_at")
        fresh = batch.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")
        if "order_outcomes" in shop.parts:
            fresh = fresh.join(shop.tables(spark).order_outcomes.select("order_id"), "order_id", "left_anti")
        versions.publish(spark, posting.post_pending(spark, shop, None, fresh, "received_at", {"epoch": epoch_id}))

    orders = source_stream(spark, root, "order_requests", max_files)
    writer = (orders.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(post_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def posted_outcomes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Outcomes of every order posted so far."""
    shop = versions.newest(spark, shop_dir)
    if shop is None or "order_outcomes" not in shop.parts:
        return spark.createDataFrame([], OUTCOME_SCHEMAS["order_outcomes"])
    return shop.tables(spark).order_outcomes
