"""From batches to buyers: who got units of a recalled batch, or of one past its expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, iso_date

BUYER = ["bill_no", "customer_name", "customer_email", "customer_phone"]


def recalled(batches: DataFrame, supplier: str, start, end) -> DataFrame:
    """A supplier's batches (by name, without case and outer spaces) added from ``start`` to ``end``."""
    return batches.where((F.lower(F.trim("supplier")) == F.lower(F.trim(F.lit(supplier))))
                         & iso_date("date_of_adding").between(as_date(start), as_date(end)))


def recall_batches(batches: DataFrame, bill_items: DataFrame, bills: DataFrame, supplier: str, start, end) -> DataFrame:
    """Every bill with units of a recalled batch, with the buyer's contact details as stored."""
    affected = recalled(batches, supplier, start, end).select("batch_id", "batch_no")
    sold = bill_items.select("batch_id", "bill_id", "quantity").join(affected, "batch_id")
    units = sold.groupBy("batch_id", "bill_id", "batch_no").agg(F.sum("quantity").alias("units"))
    return units.join(bills.select("bill_id", *BUYER, F.col("created_at").alias("sold_at")), "bill_id").select(
        "batch_id", "bill_id", "batch_no", *BUYER, "sold_at", "units")


def pull_list(batches: DataFrame, supplier: str, start, end) -> DataFrame:
    """Recalled batches that are still on the shelf, with their quantity."""
    return recalled(batches, supplier, start, end).where("quantity_available > 0").select(
        "batch_id", "medicine_id", "batch_no", "supplier", "expiry_date", "quantity_available")


def expired_sales(bill_items: DataFrame, bills: DataFrame, batches: DataFrame) -> DataFrame:
    """Bill lines sold after their batch's expiry day, with the buyer's contact details as stored."""
    dated = batches.select("batch_id", iso_date("expiry_date").alias("expiry_date")).where("expiry_date IS NOT NULL")
    lines = bill_items.select("bill_item_id", "bill_id", "medicine_id", "batch_id", "quantity").join(dated, "batch_id")
    late = F.datediff("created_at", "expiry_date")
    return (lines.join(bills.select("bill_id", *BUYER, "created_at"), "bill_id").where(late > 0)
            .select("bill_item_id", "bill_id", *BUYER, "medicine_id", "batch_id", "quantity", "expiry_date",
                    late.alias("days_expired")))


# Reference SQL (DuckDB, tables as views) used by the tests.
RECALL_BATCHES_SQL = """
SELECT b.batch_id, s.bill_id, b.batch_no, s.bill_no, s.customer_name, s.customer_email, s.customer_phone,
       s.created_at AS sold_at, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM medicine_batches b JOIN bill_items i USING (batch_id) JOIN bills s ON s.bill_id = i.bill_id
WHERE lower(trim(b.supplier)) = lower('{supplier}')
  AND CASE WHEN regexp_full_match(b.date_of_adding, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN try_cast(b.date_of_adding AS DATE) END BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY ALL
"""

EXPIRED_SALES_SQL = """
WITH b AS (SELECT batch_id, CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 THEN try_cast(expiry_date AS DATE) END AS expiry FROM medicine_batches)
SELECT i.bill_item_id, i.bill_id, s.bill_no, s.customer_name, s.customer_email, s.customer_phone, i.medicine_id,
       i.batch_id, i.quantity, b.expiry AS expiry_date, CAST(CAST(s.created_at AS DATE) - b.expiry AS INTEGER) AS days_expired
FROM bill_items i JOIN bills s USING (bill_id) JOIN b ON b.batch_id = i.batch_id
WHERE CAST(s.created_at AS DATE) > b.expiry
"""
