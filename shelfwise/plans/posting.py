"""Posting sale requests as bills: admission, allocation, numbering and a run commit.

A run admits whole orders (see :mod:`shelfwise.plans.admission`), then draws stock for
the accepted ones. Pinned lines take their units from their batch. Unpinned lines are
drawn first-expiry-first-out from each batch's stock *less the units that accepted
pinned lines take from it*: for a sequence in which every draw fits, that is exactly
where sequential first-expiry-first-out lands, so the draw is one interval-overlap join.

The run then adds bills, bill lines and sale movements and gives the new batch balances.
:func:`post_pending` writes them as the next version of a shop; :func:`post_next_day`
replays orders with one version per day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, WALK_IN, money
from shelfwise.operators.sequence import assign_ids, overlap_join, running_sum
from shelfwise.operators.stock import distinct_orders
from shelfwise.plans.admission import ACCEPTED, admit
from shelfwise.session import file_system, small_broadcasts, stage, staging_scope
from shelfwise.sources import versions
from shelfwise.sources.tables import STORED_SCHEMAS

SALE_NOTE = "Billing deduction"
RESULT_COLUMNS = ["order_id", "status", "reason", "subtotal", "discount", "total_amount"]


@dataclass
class PostedRun:
    """What one posting run produced: outcomes and the four new datasets."""

    outcomes: DataFrame
    bills: DataFrame
    bill_items: DataFrame
    movements: DataFrame
    batches: DataFrame


def draws_for(accepted_lines: DataFrame, sup: DataFrame, placements: DataFrame) -> DataFrame:
    """Batch draws of accepted lines: pinned from their batch, the rest FEFO on what is left.

    ``placements`` gives, per line, the FEFO units of accepted orders up to and including
    it (``fa``) and the units lost to expiry by its day (``lost_a``); together they place
    the line's draw at ``[fa + lost_a - q, fa + lost_a)`` on its medicine's supply line of
    stock less pinned reservations.
    """
    pinned = accepted_lines.where(F.col("pinned"))
    reserved = pinned.groupBy("batch_id").agg(F.sum("q").alias("reserved"))
    cap = (sup.join(reserved, "batch_id", "left")
           .withColumn("cap", F.col("available") - F.coalesce("reserved", F.lit(0))))
    cap = running_sum(cap, ["medicine_id"], ["expiry", "batch_id"], {"supply_after": F.col("cap")},
                      F.date_trunc("month", F.col("expiry")))
    cap = (cap.withColumn("supply_before", F.col("supply_after") - F.col("cap"))
           .select("medicine_id", "batch_id", "price", "supply_before", "supply_after", "rank"))
    width = (cap.groupBy("medicine_id")
             .agg(F.max("supply_after").alias("_total"), F.count(F.lit(1)).alias("_n"))
             .select("medicine_id", F.greatest(F.lit(1), F.ceil(F.col("_total") / F.col("_n")))
                     .cast("bigint").alias("_w")))
    demand = (accepted_lines.where(~F.col("pinned"))
              .join(placements.select("order_id", "line_no", "fa", "lost_a"), ["order_id", "line_no"])
              .select("order_id", "seq_at", "line_no", "medicine_id", F.col("q").alias("quantity"),
                      (F.col("fa") + F.col("lost_a")).alias("demand_after"))
              .withColumn("demand_before", F.col("demand_after") - F.col("quantity")))
    fefo = overlap_join(demand, cap, "medicine_id", ("demand_before", "demand_after"),
                        ("supply_before", "supply_after"), width)
    fefo = fefo.select("order_id", "seq_at", "line_no", "medicine_id", "batch_id", "rank",
                       F.col("overlap").alias("quantity"), F.col("price").alias("unit_price"))
    pin = (pinned.join(sup.select("batch_id", "price"), "batch_id")
           .select("order_id", "seq_at", "line_no", "medicine_id", "batch_id", "rank",
                   F.col("q").alias("quantity"), F.col("price").alias("unit_price")))
    return (fefo.unionByName(pin)
            .withColumn("line_total", (F.col("quantity") * F.col("unit_price")).cast(MONEY)))


def post(spark: SparkSession, t, orders: DataFrame, as_of, sequence: str = "ordered_at") -> PostedRun:
    """Admit and draw ``orders`` against the stored tables ``t``; build the new rows.

    Orders are processed by ``sequence`` (their order time, or their arrival time). With
    ``as_of=None`` each order is judged on the UTC date of that timestamp, as a replay day
    by day would judge it. Nothing is written here; see :func:`post_pending`.
    """
    adm = admit(spark, orders, t.medicines, t.medicine_batches, t.staff, as_of, sequence=sequence)
    decisions, heads = adm.decisions, adm.heads
    accepted = decisions.where(F.col("status") == ACCEPTED).select("order_id")
    acc_lines = adm.lines.join(accepted, "order_id", "left_semi")
    draws = stage(draws_for(acc_lines, adm.supply, adm.placements), "posting-draws")

    totals = draws.groupBy("order_id").agg(F.sum("line_total").alias("subtotal"))
    acc = (heads.join(totals, "order_id")
           .withColumn("subtotal", F.col("subtotal").cast(MONEY))
           .withColumn("discount", F.least(F.greatest(F.coalesce(money("discount"), F.lit(0)),
                                                      F.lit(0)), F.col("subtotal")).cast(MONEY))
           .withColumn("total_amount", (F.col("subtotal") - F.col("discount")).cast(MONEY))
           .withColumn("created_at", F.date_trunc("second", F.col("ordered_at")).cast("timestamp_ntz")))

    # Bill ids continue after the stored ones, in posting order.
    order_seq = ["seq_at", "order_id"]
    acc = assign_ids(acc, order_seq, t.last_id("bills"), "bill_id")

    # Bill numbers: INV-yyyyMMddHHmmss, then -2, -3, ... after stored or earlier bills in that second.
    acc = acc.withColumn("_base", F.concat(F.lit("INV-"), F.date_format("created_at", "yyyyMMddHHmmss")))
    # Only the seconds in which new bills fall are counted among the stored bills.
    stored_seconds = (t.bills.select(F.substring("bill_no", 1, 18).alias("_base"))
                      .join(acc.select("_base").distinct(), "_base", "left_semi")
                      .groupBy("_base").agg(F.count(F.lit(1)).alias("_stored")))
    same_second = Window.partitionBy("_base").orderBy(*order_seq)
    acc = (acc.join(stored_seconds, "_base", "left")
           .withColumn("_n", F.coalesce("_stored", F.lit(0)) + F.row_number().over(same_second))
           .withColumn("bill_no", F.when(F.col("_n") <= 1, F.col("_base"))
                       .otherwise(F.concat(F.col("_base"), F.lit("-"), F.col("_n").cast("string")))))
    acc = stage(acc, "posting-bills")

    bills = acc.select(
        "bill_id", "bill_no", F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"),
        F.coalesce("customer_email", F.lit("")).alias("customer_email"),
        F.col("subtotal").cast("double"), F.col("discount").cast("double"),
        F.col("total_amount").cast("double"),
        F.coalesce("payment_method", F.lit("Cash")).alias("payment_method"),
        F.col("user").alias("created_by"), "created_at",
        F.coalesce("customer_phone", F.lit("")).alias("customer_phone"))

    item_start, mv_start = t.last_id("bill_items"), t.last_id("stock_movements")
    lines_out = draws.join(acc.select("order_id", "bill_id", F.col("user").alias("created_by"),
                                      "created_at"), "order_id")
    line_seq = ["seq_at", "order_id", "line_no", "rank"]
    lines_out = assign_ids(lines_out, line_seq, item_start, "bill_item_id")
    lines_out = lines_out.withColumn("movement_id", F.col("bill_item_id") - F.lit(item_start) + mv_start)
    items = lines_out.select("bill_item_id", "bill_id", "medicine_id", "batch_id", "quantity",
                             F.col("unit_price").cast("double"), F.col("line_total").cast("double"))
    movements = lines_out.select(
        "movement_id", "medicine_id", "batch_id", F.lit("sale").alias("movement_type"),
        (-F.col("quantity")).alias("quantity_change"), F.col("bill_id").alias("reference_id"),
        F.lit(SALE_NOTE).alias("notes"), "created_by", "created_at")

    drawn = draws.groupBy("batch_id").agg(F.sum("quantity").alias("_drawn"))
    batches = (t.medicine_batches.join(drawn, "batch_id", "left")
               .withColumn("quantity_available",
                           F.col("quantity_available") - F.coalesce("_drawn", F.lit(0)))
               .select(*STORED_SCHEMAS["medicine_batches"].fieldNames()))

    outcomes = (decisions.join(acc.select("order_id", "subtotal", "discount", "total_amount"),
                               "order_id", "left")
                .select(*RESULT_COLUMNS))
    return PostedRun(outcomes, bills, items, movements, batches)


def with_run(t, written: dict[str, DataFrame]):
    """The stored tables after a committed run: appended facts and new balances."""
    return t.replace(
        bills=t.bills.unionByName(written["bills"]),
        bill_items=t.bill_items.unionByName(written["bill_items"]),
        stock_movements=t.stock_movements.unionByName(written["stock_movements"]),
        medicine_batches=written["medicine_batches"])


def post_pending(spark: SparkSession, shop: versions.Version, as_of, orders: DataFrame | None = None,
                 sequence: str = "ordered_at", notes: dict | None = None) -> versions.Version:
    """The shop after posting ``orders`` (by default, all without an outcome); not yet published."""
    t = shop.tables(spark)
    with staging_scope(spark), small_broadcasts(spark):
        run = post(spark, t, versions.pending(t, "order_requests") if orders is None else orders, as_of, sequence)
        return versions.write(
            spark, shop, {"medicine_batches": run.batches},
            {"bills": run.bills, "bill_items": run.bill_items, "stock_movements": run.movements,
             "order_outcomes": run.outcomes},
            last_ids={"medicine_batches": t.last_id("medicine_batches")}, notes=notes)


def plan_days(spark: SparkSession, shop: versions.Version) -> versions.Version:
    """Decide all pending orders, each on the UTC day it was placed, and store what each day posts.

    One pass decides all days. The shop's notes then name the stored plan and its days; no
    table changes yet, but the ids that the plan uses are taken.
    """
    t, plan = shop.tables(spark), f"{shop.shop}/data/days-from-{shop.number}"
    with staging_scope(spark), small_broadcasts(spark):
        orders = versions.pending(t, "order_requests")
        run = post(spark, t, orders, None)
        order_day = distinct_orders(orders).select("order_id", F.to_date("ordered_at").alias("day"))
        bills = run.bills.withColumn("day", F.to_date("created_at"))
        dated = {"bills": (bills, "bill_id"),
                 "bill_items": (run.bill_items.join(bills.select("bill_id", "day"), "bill_id"), "bill_item_id"),
                 "stock_movements": (run.movements.withColumn("day", F.to_date("created_at")), "movement_id"),
                 "order_outcomes": (run.outcomes.join(order_day, "order_id"), "order_id")}
        for name, (df, key) in dated.items():
            df.repartitionByRange("day", key).write.mode("overwrite").partitionBy("day").parquet(f"{plan}/{name}")
    # The list of days is bounded by the calendar span of the feed, not by its size.
    days = [str(r["day"]) for r in spark.read.parquet(f"{plan}/order_outcomes").select("day").distinct().orderBy("day").collect()]
    taken = {name: max(t.last_id(name), spark.read.parquet(f"{plan}/{name}").agg(F.max(dated[name][1])).first()[0] or 0)
             for name in ("bills", "bill_items", "stock_movements")} if days else {}
    return versions.publish(spark, versions.write(spark, shop, last_ids=taken, notes={"plan": plan, "days": days}))


def post_next_day(spark: SparkSession, shop: versions.Version) -> versions.Version:
    """Publish the first day of the shop's plan that is still open: its sales and new balances."""
    day, *later = shop.notes["days"]
    t, plan, folders = shop.tables(spark), shop.notes["plan"], {}
    for name in ("bills", "bill_items", "stock_movements", "order_outcomes"):
        fs, folder = file_system(spark, f"{plan}/{name}/day={day}")
        if fs.exists(folder):  # a day without accepted orders has no bills
            folders[name] = f"{plan}/{name}/day={day}"
    changed = {}
    if "stock_movements" in folders:
        drawn = (spark.read.parquet(folders["stock_movements"]).groupBy("batch_id")
                 .agg(F.sum("quantity_change").alias("_change")))
        changed["medicine_batches"] = t.medicine_batches.join(drawn, "batch_id", "left").withColumn(
            "quantity_available", F.col("quantity_available") + F.coalesce("_change", F.lit(0)))
    known = {name: t.last_id(name) for name in ("bills", "bill_items", "stock_movements", "medicine_batches")}
    return versions.publish(spark, versions.write(spark, shop, changed, folders=folders, last_ids=known,
                                                  notes={"days": later}))
