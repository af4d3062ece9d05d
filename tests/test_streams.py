"""Streaming jobs drained to the end equal their batch counterparts, also after a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import spark_rows
from shelfwise.functions import money
from shelfwise.sources import load
from shelfwise.streaming import jobs as streams


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-")
    return f"{base}/out", f"{base}/checkpoint"


def test_stock_stream_equals_ledger_sums_and_survives_restart(spark, small_root):
    out, ckpt = _dirs()
    streams.drain(streams.start_stream_stock(spark, small_root, out, ckpt))
    first = spark_rows(streams.published_stock(spark, ckpt))
    moves = load(spark, small_root).stock_movements
    want = spark_rows(streams.stock_balances(moves).select("batch_id", "balance", "movements",
                                                            "last_movement_at"))
    assert first == want
    streams.drain(streams.start_stream_stock(spark, small_root, out, ckpt))
    assert spark_rows(streams.published_stock(spark, ckpt)) == first


def test_sales_stream_in_order_equals_hourly_totals(spark, small_root):
    out, ckpt = _dirs()
    streams.drain(streams.start_stream_sales(spark, small_root, out, ckpt, "hour", "1 hour"))
    got = spark_rows(streams.published_sales(spark, out, ckpt))
    bills = load(spark, small_root).bills
    want = spark_rows(bills.groupBy(F.date_trunc("hour", "created_at").alias("s"))
                      .agg(F.sum(money("total_amount")).cast("decimal(18,2)").alias("sales"),
                           F.count(F.lit(1)).alias("bills"))
                      .select(F.col("s").cast("timestamp_ntz").alias("window_start"),
                              (F.col("s") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
                              "sales", "bills"))
    # A single file arrives in one trigger, so no bill is behind the watermark.
    assert got == want


def test_order_stream_posts_each_order_once_across_restarts(spark, small_root):
    runs, ckpt = _dirs()
    streams.drain(streams.start_stream_post_orders(spark, small_root, runs, ckpt))
    first = spark_rows(streams.posted_outcomes(spark, runs))
    streams.drain(streams.start_stream_post_orders(spark, small_root, runs, ckpt))
    again = streams.posted_outcomes(spark, runs)
    assert spark_rows(again) == first
    assert again.select("order_id").distinct().count() == again.count()


def _feed(spark, df, name: str, files: int, order: str) -> str:
    """A table as a folder of files that arrive one after the other, earlier rows first."""
    root = tempfile.mkdtemp(prefix="feed-")
    rows = df.orderBy(order).collect()
    size = -(-len(rows) // files)
    for k in range(files):
        spark.createDataFrame(rows[k * size:(k + 1) * size], df.schema).coalesce(1).write.mode("append").parquet(
            f"{root}/{name}.parquet")
    return root


def test_finished_windows_are_published_once_over_files_and_restarts(spark, small_root):
    bills = load(spark, small_root).bills
    root, (out, ckpt) = _feed(spark, bills, "bills", 4, "created_at"), _dirs()
    streams.drain(streams.start_stream_sales(spark, root, out, ckpt, "day", "1 hour", max_files=1))
    first = spark_rows(streams.finished_sales(spark, out))
    last = bills.agg(F.max("created_at")).first()[0]
    late = bills.limit(1).withColumn("created_at", F.lit(last).cast("timestamp_ntz") + F.expr("INTERVAL 3 DAYS"))
    late.write.mode("append").parquet(f"{root}/bills.parquet")
    streams.drain(streams.start_stream_sales(spark, root, out, ckpt, "day", "1 hour", max_files=1))
    finished = streams.finished_sales(spark, out)
    assert max(spark_rows(finished.select("window_start")).values()) == 1
    assert not first - spark_rows(finished) and finished.count() > sum(first.values())
    days = bills.select(F.to_date("created_at")).distinct().count()
    assert finished.count() == days and streams.published_sales(spark, out, ckpt).count() == days + 1


def test_order_stream_plans_do_not_grow_with_the_triggers(spark, small_root):
    """Four triggers, with a restart and a late copy of an order between them."""
    t = load(spark, small_root)
    requests = t.order_requests.orderBy("received_at", "order_id").limit(40)
    root, (shop, ckpt) = _feed(spark, requests, "order_requests", 3, "received_at"), _dirs()
    for name in ("medicines", "medicine_batches", "staff", "bills", "bill_items", "stock_movements"):
        t[name].write.parquet(f"{root}/{name}.parquet")
    streams.drain(streams.start_stream_post_orders(spark, root, shop, ckpt, max_files=1))
    plan = lambda: load(spark, shop).bills._jdf.queryExecution().optimizedPlan().toString().count("\n")
    before, n = plan(), streams.posted_outcomes(spark, shop).count()
    requests.limit(5).write.mode("append").parquet(f"{root}/order_requests.parquet")
    streams.drain(streams.start_stream_post_orders(spark, root, shop, ckpt, max_files=1))
    assert plan() == before
    outcomes = streams.posted_outcomes(spark, shop)
    assert outcomes.count() == n == outcomes.select("order_id").distinct().count()
