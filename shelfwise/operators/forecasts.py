"""What to order, and what will expire unsold, at the rate of the last thirty days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, as_date, iso_date, money
from shelfwise.operators.sales import created_between
from shelfwise.operators.sequence import running_sum
from shelfwise.operators.stock import low_stock

RATE_DAYS = 30


def recent_units(bill_items: DataFrame, bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Units sold per medicine on the thirty UTC dates that end with ``as_of``."""
    recent = created_between(bills, as_of - dt.timedelta(days=RATE_DAYS - 1), as_of).select("bill_id")
    return (bill_items.join(recent, "bill_id", "left_semi").groupBy("medicine_id")
            .agg(F.sum("quantity").alias("units_sold")))


def reorder_suggestions(medicines: DataFrame, batches: DataFrame, bills: DataFrame, bill_items: DataFrame,
                        as_of: dt.date, cover_days: int) -> DataFrame:
    """Low-stock medicines with the quantity that makes stock last ``cover_days`` at recent sales."""
    units = F.coalesce("units_sold", F.lit(0))
    needed = F.ceil(units * cover_days / RATE_DAYS)
    return (low_stock(medicines, batches, as_of).join(recent_units(bill_items, bills, as_of), "medicine_id", "left")
            .select("medicine_id", "name", "strength", "reorder_level", "total_stock", units.alias("units_sold"),
                    F.greatest(F.lit(0), needed - F.col("total_stock")).cast("bigint").alias("order_quantity")))


def expiry_forecast(batches: DataFrame, medicines: DataFrame, bills: DataFrame, bill_items: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Per unexpired batch in stock, the units that should sell in time and those that should not.

    A medicine's batches sell one after another by expiry. By a batch's expiry, it and those
    before it can have sold no more than the recent rate allows, so the units sold up to
    batch i are the least of: all units up to i, and for any batch k up to i, the limit of k
    plus all units between k and i. With Q as running sum of units, that is Q plus the
    running minimum of (limit - Q), where above 0 counts as 0.
    """
    order, month = ["expiry", "batch_id"], F.date_trunc("month", F.col("expiry"))
    open_ = (batches.where("quantity_available > 0")
             .select("batch_id", "medicine_id", "quantity_available", money("unit_price").alias("price"),
                     iso_date("expiry_date").alias("expiry"))
             .where(F.col("expiry") >= as_date(as_of))
             .join(medicines.select("medicine_id").distinct(), "medicine_id", "left_semi")
             .join(recent_units(bill_items, bills, as_of), "medicine_id", "left")
             .withColumn("days_left", F.datediff("expiry", as_date(as_of))))
    limit = F.expr(f"greatest(0, coalesce(units_sold, 0)) * days_left div {RATE_DAYS}")
    total = running_sum(open_, ["medicine_id"], order, {"upto": F.col("quantity_available")}, month)
    excess = running_sum(total.withColumn("over", F.col("upto") - limit), ["medicine_id"], order,
                         {"most": F.col("over")}, month, how="max")
    excess = running_sum(excess, ["medicine_id"], order, {"most_before": F.col("over")}, month, how="max", inclusive=False)
    zero = F.lit(0)
    unsold = F.greatest(zero, "most") - F.greatest(zero, F.coalesce("most_before", zero))
    return excess.select(
        "batch_id", "medicine_id", "quantity_available", "days_left",
        (F.col("quantity_available") - unsold).cast("bigint").alias("expected_sold"),
        unsold.cast("bigint").alias("expected_unsold"), (unsold * F.col("price")).cast(MONEY).alias("loss"))


# Reference SQL (DuckDB, tables as views) used by the tests.
REORDER_SUGGESTIONS_SQL = """
WITH s AS (SELECT medicine_id, SUM(quantity_available) AS q FROM medicine_batches
           WHERE CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN try_cast(expiry_date AS DATE) END >= DATE '{as_of}' GROUP BY medicine_id),
u AS (SELECT medicine_id, SUM(quantity) AS units FROM bill_items
      WHERE bill_id IN (SELECT bill_id FROM bills
                        WHERE CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - 29 AND DATE '{as_of}')
      GROUP BY medicine_id)
SELECT medicine_id, name, strength, reorder_level, CAST(COALESCE(q, 0) AS BIGINT) AS total_stock,
       CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
       CAST(greatest(0, (COALESCE(units, 0) * {cover} + 29) // 30 - COALESCE(q, 0)) AS BIGINT) AS order_quantity
FROM medicines LEFT JOIN s USING (medicine_id) LEFT JOIN u USING (medicine_id)
WHERE is_active = 1 AND COALESCE(q, 0) <= reorder_level
"""
