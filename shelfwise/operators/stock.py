"""Sellable stock per medicine and the screens built on it.

A batch counts towards a medicine's stock on day ``as_of`` when its expiry date is valid
text and not before ``as_of``; it is *sellable* when it also holds units. Batches are
aggregated per medicine before the join to the catalogue, so the join sees one row per
medicine and the heavy side of the work is a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, contains_literal, contains_pattern, iso_date, money


def unexpired_batches(batches: DataFrame, as_of) -> DataFrame:
    """Batches whose valid expiry date is on or after ``as_of``, with the parsed date."""
    exp = iso_date("expiry_date")
    return (batches.select("batch_id", "medicine_id", "quantity_available", "unit_price",
                           exp.alias("expiry"))
            .where(F.col("expiry") >= as_date(as_of)))


def sellable_batches(batches: DataFrame, as_of) -> DataFrame:
    """Batches that can be sold on ``as_of``: units on hand and not expired."""
    return unexpired_batches(batches, as_of).where(F.col("quantity_available") > 0)


def stock_by_medicine(batches: DataFrame, as_of) -> DataFrame:
    """Per medicine id present in the batches: unexpired units and the nearest sellable expiry."""
    return (unexpired_batches(batches, as_of)
            .groupBy("medicine_id")
            .agg(F.sum("quantity_available").alias("total_stock"),
                 F.min(F.when(F.col("quantity_available") > 0, F.col("expiry")))
                 .alias("nearest_expiry")))


def with_stock(medicines: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Medicines with ``total_stock`` (0 when none) and ``nearest_expiry`` (null when none)."""
    stock = stock_by_medicine(batches, as_of)
    return (medicines.join(stock, "medicine_id", "left")
            .withColumn("total_stock", F.coalesce("total_stock", F.lit(0)).cast("bigint")))


def stock_on_hand(medicines: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Sellable stock and nearest expiry for every medicine, active or not."""
    return with_stock(medicines.select("medicine_id"), batches, as_of).select(
        "medicine_id", "total_stock", "nearest_expiry")


def low_stock(medicines: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Active medicines at or below their reorder level, including those with no batches."""
    active = medicines.where(F.col("is_active") == 1).select(
        "medicine_id", "name", "strength", "reorder_level")
    return (with_stock(active, batches, as_of)
            .where(F.col("total_stock") <= F.col("reorder_level"))
            .select("medicine_id", "name", "strength", "reorder_level", "total_stock"))


def stock_levels(medicines: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Every medicine with its stock, and whether it is on the low-stock list."""
    low = (F.col("is_active") == 1) & (F.col("total_stock") <= F.col("reorder_level"))
    return with_stock(medicines, batches, as_of).select(
        "medicine_id", "name", "is_active", "reorder_level", "total_stock", "nearest_expiry",
        F.coalesce(low, F.lit(False)).alias("is_low"))


def search_text():
    """Name, strength and manufacturer joined by single spaces, nulls as empty."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit(""))
                              for c in ("name", "strength", "manufacturer")])


def search_medicines(medicines: DataFrame, batches: DataFrame, as_of, q: str = "",
                     include_inactive: bool = False) -> DataFrame:
    """Catalogue search with stock; a match may span the joined fields."""
    m = medicines
    if not include_inactive:
        m = m.where(F.col("is_active") == 1)
    m = m.where(contains_pattern(search_text(), q)).select(
        "medicine_id", "name", "strength", "manufacturer", "is_active")
    return with_stock(m, batches, as_of).select(
        "medicine_id", "name", "strength", "manufacturer", "is_active", "total_stock",
        "nearest_expiry")


def inventory_view(medicines: DataFrame, batches: DataFrame, as_of, term: str = "") -> DataFrame:
    """Active medicines where one field alone contains the literal term, flagged when low."""
    hit = F.lit(True)
    if term:
        hit = (contains_literal("name", term) | contains_literal("strength", term)
               | contains_literal("manufacturer", term))
    m = (medicines.where((F.col("is_active") == 1) & hit)
         .select("medicine_id", "name", "strength", "manufacturer", "reorder_level"))
    return (with_stock(m, batches, as_of)
            .withColumn("is_low_stock", F.col("total_stock") <= F.col("reorder_level"))
            .select("medicine_id", "name", "strength", "manufacturer", "reorder_level",
                    "total_stock", "is_low_stock"))


def billable_medicines(medicines: DataFrame, batches: DataFrame, as_of, q: str = "") -> DataFrame:
    """Active medicines matching the search that hold unexpired stock."""
    return (search_medicines(medicines, batches, as_of, q, include_inactive=False)
            .where(F.col("total_stock") > 0)
            .select("medicine_id", "name", "strength", "manufacturer", "total_stock",
                    "nearest_expiry"))


def list_batches(batches: DataFrame, as_of, medicine_ids=None, active_only: bool = True) -> DataFrame:
    """Batches of chosen medicines (all when ``medicine_ids`` is None).

    ``medicine_ids`` may be a list of ids or a DataFrame with a ``medicine_id`` column;
    a DataFrame is applied as a semi-join so the id list never passes through the driver.
    """
    b = batches
    if medicine_ids is not None:
        if isinstance(medicine_ids, DataFrame):
            b = b.join(medicine_ids.select("medicine_id"), "medicine_id", "left_semi")
        else:
            b = b.where(F.col("medicine_id").isin(list(medicine_ids)))
    b = b.select("batch_id", "medicine_id", "batch_no", "quantity_available",
                 iso_date("date_of_adding").alias("date_of_adding"),
                 iso_date("expiry_date").alias("expiry_date"),
                 money("unit_price").alias("unit_price"), "supplier")
    if active_only:
        b = b.where((F.col("quantity_available") > 0)
                    & (F.col("expiry_date") >= as_date(as_of)))
    return b


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; repeated submissions of an order are identical copies."""
    return orders.dropDuplicates(["order_id"])


def order_lines(orders: DataFrame) -> DataFrame:
    """Lines of distinct orders, numbered ``line_no`` from 1 in array order."""
    return (distinct_orders(orders)
            .select("order_id", F.col("ordered_at").alias("seq_at"),
                    F.posexplode("lines").alias("pos", "line"))
            .select("order_id", "seq_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.col("line.medicine_id").alias("medicine_id"),
                    F.col("line.quantity").alias("quantity"),
                    F.col("line.batch_id").alias("batch_id")))


def pending_demand_shortfall(orders: DataFrame, medicines: DataFrame, batches: DataFrame,
                             as_of) -> DataFrame:
    """Active medicines whose waiting demand exceeds their sellable stock."""
    demand = (order_lines(orders).where(F.col("quantity") > 0)
              .groupBy("medicine_id").agg(F.sum("quantity").alias("demand")))
    stock = (sellable_batches(batches, as_of).groupBy("medicine_id")
             .agg(F.sum("quantity_available").alias("stock")))
    active = medicines.where(F.col("is_active") == 1).select("medicine_id")
    return (active.join(demand, "medicine_id")
            .join(stock, "medicine_id", "left")
            .withColumn("stock", F.coalesce("stock", F.lit(0)).cast("bigint"))
            .where(F.col("demand") > F.col("stock"))
            .select("medicine_id", F.col("demand").cast("bigint").alias("demand"), "stock",
                    (F.col("demand") - F.col("stock")).cast("bigint").alias("shortfall")))


# Reference SQL (DuckDB, tables as views) used by the tests to check these operators.
# ``{as_of}`` and the search terms are filled in by the caller.
VALID_EXPIRY_SQL = ("CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                    "THEN try_cast(expiry_date AS DATE) END")

STOCK_ON_HAND_SQL = f"""
WITH b AS (SELECT medicine_id, quantity_available AS q, {VALID_EXPIRY_SQL} AS exp FROM medicine_batches)
SELECT m.medicine_id,
       CAST(COALESCE(SUM(CASE WHEN b.exp >= DATE '{{as_of}}' THEN b.q END), 0) AS BIGINT) AS total_stock,
       MIN(CASE WHEN b.exp >= DATE '{{as_of}}' AND b.q > 0 THEN b.exp END) AS nearest_expiry
FROM medicines m LEFT JOIN b ON b.medicine_id = m.medicine_id
GROUP BY m.medicine_id
"""

LOW_STOCK_SQL = f"""
WITH b AS (SELECT medicine_id, quantity_available AS q, {VALID_EXPIRY_SQL} AS exp FROM medicine_batches),
s AS (SELECT medicine_id, SUM(q) AS total FROM b WHERE exp >= DATE '{{as_of}}' GROUP BY medicine_id)
SELECT m.medicine_id, m.name, m.strength, m.reorder_level, CAST(COALESCE(s.total, 0) AS BIGINT) AS total_stock
FROM medicines m LEFT JOIN s USING (medicine_id)
WHERE m.is_active = 1 AND COALESCE(s.total, 0) <= m.reorder_level
"""

SEARCH_MEDICINES_SQL = f"""
WITH b AS (SELECT medicine_id, quantity_available AS q, {VALID_EXPIRY_SQL} AS exp FROM medicine_batches),
s AS (SELECT medicine_id, SUM(q) AS total, MIN(CASE WHEN q > 0 THEN exp END) AS nearest
      FROM b WHERE exp >= DATE '{{as_of}}' GROUP BY medicine_id)
SELECT m.medicine_id, m.name, m.strength, m.manufacturer, m.is_active,
       CAST(COALESCE(s.total, 0) AS BIGINT) AS total_stock, s.nearest AS nearest_expiry
FROM medicines m LEFT JOIN s USING (medicine_id)
WHERE m.is_active = 1
  AND lower(COALESCE(m.name, '') || ' ' || COALESCE(m.strength, '') || ' ' || COALESCE(m.manufacturer, ''))
      LIKE lower('%' || '{{q}}' || '%')
"""

INVENTORY_VIEW_SQL = f"""
WITH b AS (SELECT medicine_id, quantity_available AS q, {VALID_EXPIRY_SQL} AS exp FROM medicine_batches),
s AS (SELECT medicine_id, SUM(q) AS total FROM b WHERE exp >= DATE '{{as_of}}' GROUP BY medicine_id)
SELECT m.medicine_id, m.name, m.strength, m.manufacturer, m.reorder_level,
       CAST(COALESCE(s.total, 0) AS BIGINT) AS total_stock, COALESCE(s.total, 0) <= m.reorder_level AS is_low_stock
FROM medicines m LEFT JOIN s USING (medicine_id)
WHERE m.is_active = 1 AND (contains(lower(m.name), lower('{{term}}'))
      OR contains(lower(m.strength), lower('{{term}}')) OR contains(lower(m.manufacturer), lower('{{term}}')))
"""

BILLABLE_MEDICINES_SQL = f"""
WITH b AS (SELECT medicine_id, quantity_available AS q, {VALID_EXPIRY_SQL} AS exp FROM medicine_batches),
s AS (SELECT medicine_id, SUM(q) AS total, MIN(CASE WHEN q > 0 THEN exp END) AS nearest
      FROM b WHERE exp >= DATE '{{as_of}}' GROUP BY medicine_id)
SELECT m.medicine_id, m.name, m.strength, m.manufacturer, CAST(s.total AS BIGINT) AS total_stock,
       s.nearest AS nearest_expiry
FROM medicines m JOIN s USING (medicine_id)
WHERE m.is_active = 1 AND s.total > 0
"""

LIST_BATCHES_SQL = f"""
SELECT batch_id, medicine_id, batch_no, quantity_available,
       CASE WHEN regexp_full_match(date_of_adding, '[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}')
            THEN try_cast(date_of_adding AS DATE) END AS date_of_adding,
       {VALID_EXPIRY_SQL} AS expiry_date,
       CAST(round(CAST(unit_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS unit_price, supplier
FROM medicine_batches
WHERE quantity_available > 0 AND {VALID_EXPIRY_SQL} >= DATE '{{as_of}}'
"""

PENDING_DEMAND_SHORTFALL_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id) order_id, lines FROM order_requests),
l AS (SELECT order_id, unnest(lines, recursive := true) FROM o),
d AS (SELECT medicine_id, SUM(quantity) AS demand FROM l WHERE quantity > 0 GROUP BY medicine_id),
b AS (SELECT medicine_id, quantity_available AS q, {VALID_EXPIRY_SQL} AS exp FROM medicine_batches),
s AS (SELECT medicine_id, SUM(q) AS stock FROM b WHERE q > 0 AND exp >= DATE '{{as_of}}' GROUP BY medicine_id)
SELECT m.medicine_id, CAST(d.demand AS BIGINT) AS demand, CAST(COALESCE(s.stock, 0) AS BIGINT) AS stock,
       CAST(d.demand - COALESCE(s.stock, 0) AS BIGINT) AS shortfall
FROM medicines m JOIN d USING (medicine_id) LEFT JOIN s USING (medicine_id)
WHERE m.is_active = 1 AND d.demand > COALESCE(s.stock, 0)
"""
