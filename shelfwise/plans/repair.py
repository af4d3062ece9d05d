"""Adding the stock movements that the ledger lacks.

A ledger that has lost rows no longer explains what was sold, received and is on the shelf.
Stored balances are taken as right: they stay, and movements are added until every bill line
has its sale, every batch its receipt, and every batch's movements sum to its balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import as_date
from shelfwise.operators.audits import batches_without_receipt, lines_without_sale
from shelfwise.operators.sequence import assign_ids
from shelfwise.plans.posting import SALE_NOTE
from shelfwise.plans.requests import ADJUSTMENT_NOTE, RECEIPT_NOTE
from shelfwise.session import stage, staging_scope
from shelfwise.sources import versions

_ROW = ["medicine_id", "batch_id", "movement_type", "quantity_change", "reference_id", "notes", "created_by", "created_at"]


def missing_sales(t) -> DataFrame:
    """A sale movement for every bill line without one whose bill, batch and medicine exist."""
    lines = lines_without_sale(t.bill_items, t.stock_movements)
    return (lines.join(t.bills.select("bill_id", "created_by", "created_at"), "bill_id")
            .join(t.medicine_batches.select("batch_id"), "batch_id", "left_semi")
            .join(t.medicines.select("medicine_id"), "medicine_id", "left_semi")
            .select("medicine_id", "batch_id", F.lit("sale").alias("movement_type"), (-F.col("quantity")).alias("quantity_change"),
                    F.col("bill_id").alias("reference_id"), F.lit(SALE_NOTE).alias("notes"), "created_by", "created_at"))


def missing_stock(t, sales: DataFrame, as_of) -> DataFrame:
    """Receipts and adjustments that bring each batch's movements, ``sales`` included, to its balance.

    A batch without a receipt gets one of what is unexplained, at least 0. What is then still
    unexplained becomes an adjustment dated ``as_of``. Batches of unknown medicines get neither.
    """
    moved = (t.stock_movements.select("batch_id", "quantity_change").unionByName(sales.select("batch_id", "quantity_change"))
             .groupBy("batch_id").agg(F.sum("quantity_change").alias("moved")))
    unreceived = batches_without_receipt(t.medicine_batches, t.stock_movements).select("batch_id", F.lit(True).alias("unreceived"))
    gap = F.col("quantity_available") - F.coalesce("moved", F.lit(0))
    receipt = F.when(F.col("unreceived"), F.greatest(gap, F.lit(0)))
    rest = gap - F.coalesce(receipt, F.lit(0))

    def row(kind, quantity, note, at):
        return F.struct(F.lit(kind).alias("movement_type"), quantity.cast("bigint").alias("quantity_change"),
                        F.lit(note).alias("notes"), at.cast("timestamp_ntz").alias("created_at"))

    added = F.array_compact(F.array(
        F.when(receipt.isNotNull(), row("stock_added", receipt, RECEIPT_NOTE, F.col("created_at"))),
        F.when(rest != 0, row("adjustment", rest, ADJUSTMENT_NOTE, as_date(as_of)))))
    nobody = F.lit(None).cast("bigint")
    return (t.medicine_batches.join(t.medicines.select("medicine_id"), "medicine_id", "left_semi")
            .join(moved, "batch_id", "left").join(unreceived, "batch_id", "left")
            .select("medicine_id", "batch_id", F.explode(added).alias("m"))
            .select("medicine_id", "batch_id", "m.*", nobody.alias("reference_id"), nobody.alias("created_by")).select(*_ROW))


def repair_ledger(spark: SparkSession, shop: versions.Version, as_of) -> tuple[versions.Version, DataFrame]:
    """The shop with a whole ledger, not yet published, and what was added per batch.

    The summary has ``sales_added``, ``receipt`` (null if none was missing) and ``adjustment``.
    """
    t = shop.tables(spark)
    with staging_scope(spark):
        sales = stage(missing_sales(t).select(*_ROW), "missing-sales")
        added = sales.unionByName(missing_stock(t, sales, as_of))
        # Equal rows may swap ids; nothing else tells them apart.
        added = stage(assign_ids(added, ["created_at", *_ROW[:5]], t.last_id("stock_movements"), "movement_id"), "repairs")
        after = versions.write(spark, shop, added={"stock_movements": added})

        def total(kind):
            return F.sum(F.when(F.col("movement_type") == kind, F.col("quantity_change")))

        summary = added.groupBy("batch_id").agg(
            F.count_if(F.col("movement_type") == "sale").alias("sales_added"), total("stock_added").alias("receipt"),
            F.coalesce(total("adjustment"), F.lit(0)).alias("adjustment"))
        path = f"{shop.shop}/data/ledger-repair-{shop.number + 1}"
        summary.write.mode("overwrite").parquet(path)
    return after, spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views) used by the tests.
REPAIR_LEDGER_SQL = """
WITH s AS (
  SELECT i.batch_id, i.quantity FROM bill_items i
  WHERE i.bill_id IN (SELECT bill_id FROM bills) AND i.batch_id IN (SELECT batch_id FROM medicine_batches)
    AND i.medicine_id IN (SELECT medicine_id FROM medicines)
    AND NOT EXISTS (SELECT 1 FROM stock_movements m WHERE m.movement_type = 'sale' AND m.reference_id = i.bill_id
                    AND m.medicine_id = i.medicine_id AND m.batch_id = i.batch_id AND m.quantity_change = -i.quantity)),
b AS (
  SELECT b.batch_id, b.medicine_id IN (SELECT medicine_id FROM medicines) AS known,
         (SELECT COUNT(*) FROM s WHERE s.batch_id = b.batch_id) AS sales_added,
         b.quantity_available - COALESCE((SELECT SUM(quantity_change) FROM stock_movements m WHERE m.batch_id = b.batch_id), 0)
           + COALESCE((SELECT SUM(quantity) FROM s WHERE s.batch_id = b.batch_id), 0) AS gap,
         NOT EXISTS (SELECT 1 FROM stock_movements m WHERE m.movement_type = 'stock_added' AND m.batch_id = b.batch_id
                     AND m.medicine_id = b.medicine_id) AS unreceived
  FROM medicine_batches b),
r AS (SELECT *, CASE WHEN known AND unreceived THEN greatest(gap, 0) END AS receipt FROM b)
SELECT batch_id, sales_added, CAST(receipt AS BIGINT) AS receipt,
       CAST(CASE WHEN known THEN gap - COALESCE(receipt, 0) ELSE 0 END AS BIGINT) AS adjustment
FROM r WHERE sales_added > 0 OR receipt IS NOT NULL OR (known AND gap <> 0)
"""
