"""Management reports over the stored tables: stock lost to expiry, and supplier activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, as_date, iso_date, money


def expiry_write_off(batches: DataFrame, medicines: DataFrame, as_of) -> DataFrame:
    """Units and value still held in batches that expired before ``as_of``.

    One row per medicine and expiry month (``yyyy-MM``): the number of such batches, their
    units and their value at each batch's price rounded to cents. Batches with an invalid
    expiry date or no units are not counted; medicines must exist.
    """
    lost = (batches.where(F.col("quantity_available") > 0)
            .select("medicine_id", "quantity_available", money("unit_price").alias("price"),
                    iso_date("expiry_date").alias("expiry"))
            .where(F.col("expiry") < as_date(as_of))
            .groupBy("medicine_id", F.date_format("expiry", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("quantity_available").alias("units"),
                 F.sum(F.col("quantity_available") * F.col("price")).alias("value")))
    return (lost.join(medicines.select("medicine_id", "name"), "medicine_id")
            .select("medicine_id", "name", "month", F.col("batches").cast("bigint"),
                    F.col("units").cast("bigint"), F.col("value").cast(MONEY)))


def supplier_summary(batches: DataFrame, movements: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Per supplier (empty text when none): batches received, units received by
    stock_added movements, units sold on bill lines, and units on hand now."""
    per_batch = batches.select("batch_id", F.coalesce("supplier", F.lit("")).alias("supplier"),
                               "quantity_available")
    received = (movements.where(F.col("movement_type") == "stock_added")
                .groupBy("batch_id").agg(F.sum("quantity_change").alias("received")))
    sold = bill_items.groupBy("batch_id").agg(F.sum("quantity").alias("sold"))
    return (per_batch.join(received, "batch_id", "left").join(sold, "batch_id", "left")
            .groupBy("supplier")
            .agg(F.count(F.lit(1)).cast("bigint").alias("batches"),
                 F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("received_units"),
                 F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("sold_units"),
                 F.sum("quantity_available").cast("bigint").alias("on_hand_units")))


# Reference SQL (DuckDB, tables as views) used by the tests; ``{as_of}`` is filled in.
EXPIRY_WRITE_OFF_SQL = """
WITH b AS (SELECT medicine_id, quantity_available AS q,
                  CAST(round(CAST(unit_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS price,
                  CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN try_cast(expiry_date AS DATE) END AS exp
           FROM medicine_batches WHERE quantity_available > 0)
SELECT b.medicine_id, m.name, strftime(b.exp, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS batches,
       CAST(SUM(b.q) AS BIGINT) AS units, CAST(SUM(b.q * b.price) AS DECIMAL(18,2)) AS value
FROM b JOIN medicines m USING (medicine_id)
WHERE b.exp < DATE '{as_of}'
GROUP BY b.medicine_id, m.name, strftime(b.exp, '%Y-%m')
"""

SUPPLIER_SUMMARY_SQL = """
WITH r AS (SELECT batch_id, SUM(quantity_change) AS received FROM stock_movements
           WHERE movement_type = 'stock_added' GROUP BY batch_id),
s AS (SELECT batch_id, SUM(quantity) AS sold FROM bill_items GROUP BY batch_id)
SELECT COALESCE(b.supplier, '') AS supplier, CAST(COUNT(*) AS BIGINT) AS batches,
       CAST(COALESCE(SUM(r.received), 0) AS BIGINT) AS received_units,
       CAST(COALESCE(SUM(s.sold), 0) AS BIGINT) AS sold_units,
       CAST(SUM(b.quantity_available) AS BIGINT) AS on_hand_units
FROM medicine_batches b LEFT JOIN r USING (batch_id) LEFT JOIN s USING (batch_id)
GROUP BY COALESCE(b.supplier, '')
"""
