"""Sale requests: validation, line numbering, supply, quotes and allocation.

Lines are the exploded ``lines`` array of each distinct order (resubmitted copies of an
order are identical rows, so one copy is kept). Supply is the set of batches sellable on
``as_of``, ranked per medicine by (expiry date, batch id); each batch covers the
half-open interval ``[supply_before, supply_after)`` of its medicine's cumulative units.

First-expiry-first-out allocation is an interval-overlap join between that supply line
and the cumulative demand of the lines, so no line is ever replayed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, WALK_IN, money
from shelfwise.operators.sequence import overlap_join, running_sum
from shelfwise.operators.stock import distinct_orders, order_lines, sellable_batches

DEFAULT_ORDER_USER = 2
# Lines are taken in the order their orders are processed: by the sequencing time
# ``seq_at`` (when the order was placed, or when it arrived), then order id and line number.
LINE_ORDER = ["seq_at", "order_id", "line_no"]


def sequence_chunk(ts: str = "seq_at") -> Column:
    """The hour of a timestamp: the coarse chunk used for two-level running sums."""
    return F.date_trunc("hour", F.col(ts))


def is_pinned(batch_col: str = "batch_id") -> Column:
    return F.col(batch_col).isNotNull() & (F.col(batch_col) != 0)


# ---------------------------------------------------------------- validation

def validate_order_requests(orders: DataFrame) -> DataFrame:
    """One row per distinct order: the sorted reasons it is invalid, and its filled defaults."""
    lines = F.coalesce(F.col("lines"), F.array())
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.size(lines) == 0, F.lit("empty_cart")),
        F.when(F.exists(lines, lambda x: x["quantity"].isNull() | (x["quantity"] <= 0)),
               F.lit("invalid_quantity")),
        F.when(F.exists(lines, lambda x: x["medicine_id"].isNull()), F.lit("missing_medicine")))))
    return (distinct_orders(orders)
            .select("order_id", reasons.alias("reasons"),
                    F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"),
                    F.coalesce("customer_email", F.lit("")).alias("customer_email"),
                    F.coalesce("customer_phone", F.lit("")).alias("customer_phone"),
                    F.coalesce("created_by", F.lit(DEFAULT_ORDER_USER)).cast("bigint").alias("created_by"),
                    F.coalesce(money("discount"), F.lit(0).cast(MONEY)).alias("discount"),
                    F.coalesce("payment_method", F.lit("Cash")).alias("payment_method"))
            .withColumn("is_valid", F.size("reasons") == 0)
            .select("order_id", "is_valid", "reasons", "customer_name", "customer_email",
                    "customer_phone", "created_by", "discount", "payment_method"))


# ---------------------------------------------------------------- supply

def supply(batches: DataFrame, as_of) -> DataFrame:
    """Sellable batches per medicine with FEFO rank and cumulative supply bounds."""
    s = sellable_batches(batches, as_of).select(
        "batch_id", "medicine_id", F.col("quantity_available").alias("available"),
        money("unit_price").alias("price"), "expiry")
    s = running_sum(s, ["medicine_id"], ["expiry", "batch_id"],
                    {"supply_after": F.col("available"), "rank": F.lit(1)},
                    F.date_trunc("month", F.col("expiry")))
    return (s.withColumn("supply_before", F.col("supply_after") - F.col("available"))
            .withColumn("rank", F.col("rank").cast("int")))


def supply_totals(sup: DataFrame) -> DataFrame:
    """Per medicine: total sellable units, sellable batch count and an overlap bucket width."""
    return (sup.groupBy("medicine_id")
            .agg(F.sum("available").alias("supply_total"), F.count(F.lit(1)).alias("batches"))
            .withColumn("_w", F.greatest(F.lit(1), F.ceil(F.col("supply_total") / F.col("batches")))
                        .cast("bigint")))


# ---------------------------------------------------------------- quotes

def quote_lines(orders: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Prices each line alone against stored balances, without consuming anything."""
    lines = order_lines(orders).where(F.col("quantity") > 0)
    sup = supply(batches, as_of)
    totals = supply_totals(sup)
    # A price depends on medicine and quantity alone, and units beyond the supply cost nothing:
    # each distinct quantity is priced once, up to the supply.
    unpinned = (lines.where(~is_pinned()).select("order_id", "line_no", "medicine_id", "quantity")
                .join(totals.select("medicine_id", "supply_total"), "medicine_id", "left")
                .withColumn("taken", F.least("quantity", F.coalesce("supply_total", F.lit(0)))))
    wanted = (unpinned.where("taken > 0").select("medicine_id", "taken").distinct()
              .withColumn("d_start", F.lit(0).cast("bigint")))
    costs = (overlap_join(wanted, sup.select(
        "medicine_id", "batch_id", "price", "supply_before", "supply_after"),
        "medicine_id", ("d_start", "taken"), ("supply_before", "supply_after"),
        totals.select("medicine_id", "_w"))
        .groupBy("medicine_id", "taken").agg(F.sum(F.col("overlap") * F.col("price")).alias("cost")))
    fefo = (unpinned.join(costs, ["medicine_id", "taken"], "left")
            .select("order_id", "line_no", "medicine_id", "quantity",
                    F.coalesce("cost", F.lit(0)).cast(MONEY).alias("cost"),
                    (F.col("quantity") - F.col("taken")).cast("bigint").alias("shortfall")))
    known = batches.select("batch_id", F.col("medicine_id").alias("batch_medicine"),
                           money("unit_price").alias("price"))
    pinned = (lines.where(is_pinned()).join(known, "batch_id", "left")
              .withColumn("ok", F.col("batch_medicine") == F.col("medicine_id"))
              .select("order_id", "line_no", "medicine_id", "quantity",
                      F.when(F.col("ok"), F.col("quantity") * F.col("price")).cast(MONEY).alias("cost"),
                      F.when(F.col("ok"), F.lit(0)).cast("bigint").alias("shortfall")))
    return (fefo.unionByName(pinned)
            .withColumn("avg_price", F.round(F.try_divide(F.col("cost"), F.col("quantity")), 2).cast(MONEY))
            .select("order_id", "line_no", "medicine_id", "quantity", "cost", "avg_price",
                    "shortfall"))


def cart_totals(orders: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Preview total per order: max(0, quoted subtotal - discount), discount not clamped."""
    quoted = (quote_lines(orders, batches, as_of).groupBy("order_id")
              .agg(F.sum(F.coalesce("cost", F.lit(0))).alias("quoted")))
    d = distinct_orders(orders).select("order_id", F.coalesce(money("discount"), F.lit(0).cast(MONEY))
                                       .alias("discount"))
    return (d.join(quoted, "order_id", "left")
            .select("order_id", F.coalesce("quoted", F.lit(0)).cast(MONEY).alias("quoted_subtotal"),
                    "discount",
                    F.greatest(F.lit(0), F.coalesce("quoted", F.lit(0)) - F.col("discount"))
                    .cast(MONEY).alias("preview_total")))


# ---------------------------------------------------------------- allocation

def demand_intervals(lines: DataFrame, keys: list[str], qty: str = "quantity") -> DataFrame:
    """Cumulative demand bounds ``[demand_before, demand_after)`` per key in line order."""
    d = running_sum(lines, keys, LINE_ORDER, {"demand_after": F.col(qty)}, sequence_chunk())
    return d.withColumn("demand_before", F.col("demand_after") - F.col(qty))


def fefo_draws(lines: DataFrame, sup: DataFrame, qty: str = "quantity") -> DataFrame:
    """Draws of lines (in line order, cumulative per medicine) over supply intervals.

    ``sup`` carries ``supply_before``/``supply_after`` per medicine; it may be any
    capacity line, such as sellable stock less units reserved by pinned lines.
    """
    dem = demand_intervals(lines, ["medicine_id"], qty)
    totals = (sup.groupBy("medicine_id")
              .agg(F.max("supply_after").alias("supply_total"), F.count(F.lit(1)).alias("n"))
              .withColumn("_w", F.greatest(F.lit(1), F.ceil(F.col("supply_total") / F.col("n")))
                          .cast("bigint")))
    dem = (dem.join(totals.select("medicine_id", "supply_total"), "medicine_id")
           .where(F.col("demand_before") < F.col("supply_total"))
           .withColumn("demand_after", F.least("demand_after", "supply_total"))
           .drop("supply_total"))
    return overlap_join(dem, sup, "medicine_id", ("demand_before", "demand_after"),
                        ("supply_before", "supply_after"), totals.select("medicine_id", "_w"))


def allocate_fefo(orders: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Unpinned lines drawn first-expiry-first-out, cumulatively; partial fills allowed."""
    lines = (order_lines(orders)
             .where((F.col("quantity") > 0) & ~is_pinned())
             .select("order_id", "seq_at", "line_no", "medicine_id", "quantity"))
    sup = supply(batches, as_of).select("medicine_id", "batch_id", "price", "supply_before",
                                        "supply_after")
    return (fefo_draws(lines, sup)
            .select("order_id", "line_no", "medicine_id", "batch_id",
                    F.col("overlap").alias("quantity"), F.col("price").alias("unit_price"),
                    (F.col("overlap") * F.col("price")).cast(MONEY).alias("line_total")))


def allocate_pinned(orders: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Lines naming a batch drawn from that batch only, cumulatively in line order."""
    sup = supply(batches, as_of).select(F.col("batch_id"), F.col("medicine_id").alias("batch_medicine"),
                                        "available", "price")
    lines = (order_lines(orders).where((F.col("quantity") > 0) & is_pinned())
             .join(sup, "batch_id")
             .where(F.col("batch_medicine") == F.col("medicine_id")))
    drawn = running_sum(lines, ["batch_id"], LINE_ORDER, {"asked_after": F.col("quantity")},
                        sequence_chunk())
    take = F.greatest(F.lit(0), F.least(F.col("asked_after"), F.col("available"))
                      - F.least(F.col("asked_after") - F.col("quantity"), F.col("available")))
    return (drawn.withColumn("drawn", take.cast("bigint")).where(F.col("drawn") > 0)
            .select("order_id", "line_no", "medicine_id", "batch_id",
                    F.col("drawn").alias("quantity"), F.col("price").alias("unit_price"),
                    (F.col("drawn") * F.col("price")).cast(MONEY).alias("line_total")))


# Reference SQL (DuckDB, tables as views) used by the tests; ``{as_of}`` is filled in.
_SUPPLY_SQL = """
sup AS (SELECT batch_id, medicine_id, quantity_available AS available,
               CAST(round(CAST(unit_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS price,
               SUM(quantity_available) OVER (PARTITION BY medicine_id ORDER BY exp, batch_id) AS s_after
        FROM (SELECT *, CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                             THEN try_cast(expiry_date AS DATE) END AS exp FROM medicine_batches)
        WHERE quantity_available > 0 AND exp >= DATE '{as_of}'),
o AS (SELECT DISTINCT ON (order_id) order_id, ordered_at, lines FROM order_requests),
l AS (SELECT order_id, ordered_at, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no,
             unnest(lines) AS line FROM o),
lines AS (SELECT order_id, ordered_at, line_no, line.medicine_id AS medicine_id, line.quantity AS quantity,
                 line.batch_id AS batch_id FROM l WHERE line.quantity > 0)
"""

ALLOCATE_FEFO_SQL = "WITH " + _SUPPLY_SQL + """,
dem AS (SELECT *, SUM(quantity) OVER (PARTITION BY medicine_id ORDER BY ordered_at, order_id, line_no) AS d_after
        FROM lines WHERE batch_id IS NULL OR batch_id = 0)
SELECT d.order_id, d.line_no, d.medicine_id, s.batch_id,
       CAST(least(d.d_after, s.s_after) - greatest(d.d_after - d.quantity, s.s_after - s.available) AS BIGINT)
           AS quantity, s.price AS unit_price,
       CAST((least(d.d_after, s.s_after) - greatest(d.d_after - d.quantity, s.s_after - s.available)) * s.price
            AS DECIMAL(18,2)) AS line_total
FROM dem d JOIN sup s ON s.medicine_id = d.medicine_id
 AND least(d.d_after, s.s_after) > greatest(d.d_after - d.quantity, s.s_after - s.available)
"""

ALLOCATE_PINNED_SQL = "WITH " + _SUPPLY_SQL + """,
p AS (SELECT l.*, s.available, s.price,
             SUM(l.quantity) OVER (PARTITION BY l.batch_id ORDER BY l.ordered_at, l.order_id, l.line_no) AS asked
      FROM lines l JOIN sup s ON s.batch_id = l.batch_id AND s.medicine_id = l.medicine_id
      WHERE l.batch_id IS NOT NULL AND l.batch_id <> 0),
t AS (SELECT *, greatest(0, least(asked, available) - least(asked - quantity, available)) AS drawn FROM p)
SELECT order_id, line_no, medicine_id, batch_id, CAST(drawn AS BIGINT) AS quantity, price AS unit_price,
       CAST(drawn * price AS DECIMAL(18,2)) AS line_total
FROM t WHERE drawn > 0
"""

VALIDATE_ORDER_REQUESTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM order_requests)
SELECT order_id, len(r) = 0 AS is_valid, r AS reasons,
       COALESCE(customer_name, 'Walk-in Customer') AS customer_name, COALESCE(customer_email, '') AS customer_email,
       COALESCE(customer_phone, '') AS customer_phone, CAST(COALESCE(created_by, 2) AS BIGINT) AS created_by,
       CAST(COALESCE(round(CAST(discount AS DECIMAL(38,9)), 2), 0) AS DECIMAL(18,2)) AS discount,
       COALESCE(payment_method, 'Cash') AS payment_method
FROM (SELECT *, list_sort(list_filter([
        CASE WHEN len(COALESCE(lines, [])) = 0 THEN 'empty_cart' END,
        CASE WHEN len(list_filter(COALESCE(lines, []), lambda x: x.quantity IS NULL OR x.quantity <= 0)) > 0
             THEN 'invalid_quantity' END,
        CASE WHEN len(list_filter(COALESCE(lines, []), lambda x: x.medicine_id IS NULL)) > 0
             THEN 'missing_medicine' END], lambda x: x IS NOT NULL)) AS r FROM o)
"""
