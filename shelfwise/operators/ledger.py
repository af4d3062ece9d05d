"""Stock in the past, rebuilt from the movement ledger.

Movements are summed per batch and day or month before anything else, so later steps hold
at most one row per batch and day however busy a medicine is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, as_date, iso_date, money


def month_end_stock(movements: DataFrame, batches: DataFrame, last_month: dt.date) -> DataFrame:
    """Units and value of every medicine at every month end, from its first movement to ``last_month``.

    ``last_month`` is any day of the last month. Movements without a known batch count as
    units without value.
    """
    end = F.last_day(as_date(last_month))
    changes = (movements.groupBy("medicine_id", "batch_id", F.last_day("created_at").alias("month_end"))
               .agg(F.sum("quantity_change").alias("units")).where(F.col("month_end") <= end))
    worth = F.col("units") * F.coalesce("price", F.lit(0).cast(MONEY))
    monthly = (changes.join(batches.select("batch_id", money("unit_price").alias("price")), "batch_id", "left")
               .groupBy("medicine_id", "month_end").agg(F.sum("units").alias("units"), F.sum(worth).alias("value")))
    months = F.sequence(F.trunc("first", "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    calendar = (monthly.groupBy("medicine_id").agg(F.min("month_end").alias("first"))
                .select("medicine_id", F.explode(months).alias("month"))
                .select("medicine_id", F.last_day("month").alias("month_end")))
    # One row per medicine and month: the window's size is the calendar's, not the ledger's.
    so_far = Window.partitionBy("medicine_id").orderBy("month_end")
    return calendar.join(monthly, ["medicine_id", "month_end"], "left").select(
        "medicine_id", "month_end", F.coalesce(F.sum("units").over(so_far), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast(MONEY).alias("value"))


def stockout_periods(movements: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Every unbroken run of days on which a medicine had nothing sellable in stock.

    A batch serves a medicine on the days that end with units of it left, up to its expiry.
    Days run from the first movement of any of the medicine's batches to ``as_of``.
    """
    today = as_date(as_of)
    dated = batches.select("batch_id", "medicine_id", iso_date("expiry_date").alias("expiry")).where("expiry IS NOT NULL")
    daily = (movements.groupBy("batch_id", F.to_date("created_at").alias("day")).agg(F.sum("quantity_change").alias("change"))
             .where(F.col("day") <= today).join(dated, "batch_id"))
    by_day = Window.partitionBy("batch_id").orderBy("day")
    held = daily.select("medicine_id", "day", F.sum("change").over(by_day).alias("units"),
                        F.least(F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), today), "expiry").alias("until"))
    # Of the periods that start on one day only the longest matters, so a medicine has at most one a day.
    served = held.groupBy("medicine_id", "day").agg(F.max(F.when(F.col("units") > 0, F.col("until"))).alias("until"))
    first = served.groupBy("medicine_id").agg(F.min("day").alias("first"))
    starts = served.where("until >= day").unionByName(first.select(
        "medicine_id", F.date_add(today, 1).alias("day"), F.lit(None).cast("date").alias("until")))
    earlier = Window.partitionBy("medicine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    gaps = starts.withColumn("covered", F.max("until").over(earlier)).join(first, "medicine_id").select(
        "medicine_id", F.coalesce(F.date_add("covered", 1), "first").alias("first_day"), F.date_sub("day", 1).alias("last_day"))
    return gaps.where("first_day <= last_day").withColumn("days", F.datediff("last_day", "first_day") + 1)


#: Sizes of the time slots, as powers of two in microseconds: about 25 days, 19 hours and 36 minutes.
SLOTS = (41, 36, 31)


def _micros(at: Column) -> Column:
    return F.unix_micros(at.cast("timestamp"))


def _in_stock(movements: DataFrame, dated: DataFrame, until: Column) -> DataFrame:
    """``(medicine_id, first, start, end)``: when each batch was sellable; ``first`` orders batches.

    Windows are over the movements of one delivery.
    """
    by_time = Window.partitionBy("batch_id").orderBy("at")
    levels = (movements.groupBy("batch_id", _micros(F.col("created_at")).alias("at")).agg(F.sum("quantity_change").alias("change"))
              .withColumn("held", F.sum("change").over(by_time) > 0)
              .withColumn("turned", F.col("held") != F.coalesce(F.lag("held").over(by_time), F.lit(False)))
              .where("turned"))
    ends = F.least(F.lead("at").over(by_time), _micros(F.date_add("expiry", 1)), until)
    return (levels.join(dated, "batch_id").select("medicine_id", F.struct("expiry", "batch_id").alias("first"), "held",
                                                  F.col("at").alias("start"), ends.alias("end"))
            .where("held AND start < end").drop("held"))


def _first_to_sell(periods: DataFrame) -> DataFrame:
    """The batch to sell first, by medicine and time slot.

    Each period is cut into the largest whole slots that it fills. Of the batches that fill a
    slot only the first one counts, so a slot has one row however many batches are in stock.
    What is left at the ends of a period stays as it is, under its smallest slot.
    """
    found = []
    for slot in SLOTS:
        size = 1 << slot
        up, down = F.shiftright(F.col("start") + (size - 1), slot), F.shiftright("end", slot)
        whole = (periods.where(up < down).select("medicine_id", "first", F.explode(F.sequence(up, down - 1)).alias("at"))
                 .groupBy("medicine_id", "at").agg(F.min("first").alias("first")))
        found.append(whole.select("medicine_id", F.lit(slot).alias("slot"), "at", "first",
                                  F.lit(None).cast("bigint").alias("start"), F.lit(None).cast("bigint").alias("end")))
        piece = lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        pieces = F.when(up <= down, F.array(piece(F.col("start"), F.shiftleft(up, slot)), piece(F.shiftleft(down, slot), F.col("end")))
                        ).otherwise(F.array(piece(F.col("start"), F.col("end"))))
        periods = periods.select("medicine_id", "first", F.explode(pieces).alias("p")).select(
            "medicine_id", "first", "p.*").where("start < end")
    found.append(periods.select("medicine_id", F.lit(SLOTS[-1]).alias("slot"), F.shiftright("start", SLOTS[-1]).alias("at"),
                                "first", "start", "end"))
    return reduce(DataFrame.unionByName, found)


def fefo_breaches(bill_items: DataFrame, bills: DataFrame, batches: DataFrame, movements: DataFrame) -> DataFrame:
    """Bill lines sold from a batch while one of the medicine that expires earlier was in stock.

    Names the batch that should have been sold: of those in stock after the bill and not yet
    expired, the one that expires first. A line is compared with the first batch of its time
    slots, not with every batch in stock.
    """
    dated = batches.select("batch_id", "medicine_id", iso_date("expiry_date").alias("expiry")).where("expiry IS NOT NULL")
    last = bills.agg(F.max(_micros(F.col("created_at")))).first()[0] or 0
    best = _first_to_sell(_in_stock(movements, dated, F.lit(last + 1)))
    lines = (bill_items.select("bill_item_id", "bill_id", "medicine_id", "batch_id", "quantity")
             .join(dated.select("batch_id", F.col("expiry").alias("expiry_date")), "batch_id")
             .join(bills.select("bill_id", _micros(F.col("created_at")).alias("sold")), "bill_id"))
    slots = F.explode(F.array(*[F.struct(F.lit(s).alias("slot"), F.shiftright("sold", s).alias("at")) for s in SLOTS]))
    line = ["bill_item_id", "bill_id", "medicine_id", "batch_id", "quantity", "expiry_date", "sold"]
    passed = (lines.select(*line, slots.alias("s")).select(*line, "s.*").join(best, ["medicine_id", "slot", "at"])
              .where("first.expiry < expiry_date AND (start IS NULL OR (start <= sold AND sold < end))")
              .groupBy(*line).agg(F.min("first").alias("first")))
    # Its stock: breaches take their place among the batch's movements and read the sum so far.
    points = passed.select(F.col("first.batch_id").alias("passed_batch_id"), F.col("sold").alias("at"), F.lit(0).cast("bigint").alias("change"),
                           F.struct(*line[:-1], F.col("first.expiry").alias("passed_expiry")).alias("line"))
    moves = movements.select(F.col("batch_id").alias("passed_batch_id"), _micros(F.col("created_at")).alias("at"),
                             F.col("quantity_change").alias("change"), F.lit(None).cast(points.schema["line"].dataType).alias("line"))
    so_far = Window.partitionBy("passed_batch_id").orderBy("at")  # rows of one moment count together
    return (points.unionByName(moves).withColumn("passed_stock", F.sum("change").over(so_far)).where("line IS NOT NULL")
            .select("line.*", "passed_batch_id", "passed_stock")
            .select(*line[:-1], "passed_batch_id", "passed_expiry", "passed_stock"))


# Reference SQL (DuckDB, tables as views) used by the tests.
FEFO_BREACHES_SQL = """
WITH b AS (SELECT batch_id, medicine_id, CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                              THEN try_cast(expiry_date AS DATE) END AS expiry FROM medicine_batches),
c AS (SELECT i.bill_item_id, i.bill_id, i.medicine_id, i.batch_id, i.quantity, b.expiry AS expiry_date, s.created_at,
             p.batch_id AS passed_batch_id, p.expiry AS passed_expiry
      FROM bill_items i JOIN bills s USING (bill_id) JOIN b ON b.batch_id = i.batch_id
      JOIN b p ON p.medicine_id = i.medicine_id AND p.expiry < b.expiry AND p.expiry >= CAST(s.created_at AS DATE)),
k AS (SELECT c.* EXCLUDE (created_at), CAST(SUM(m.quantity_change) AS BIGINT) AS passed_stock
      FROM c JOIN stock_movements m ON m.batch_id = c.passed_batch_id AND m.created_at <= c.created_at GROUP BY ALL)
SELECT * FROM k WHERE passed_stock > 0
QUALIFY row_number() OVER (PARTITION BY bill_item_id ORDER BY passed_expiry, passed_batch_id) = 1
"""

MONTH_END_STOCK_SQL = """
WITH m AS (SELECT s.medicine_id, CAST(s.created_at AS DATE) AS day, s.quantity_change AS q,
                  s.quantity_change * COALESCE(CAST(round(CAST(b.unit_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)), 0) AS v
           FROM stock_movements s LEFT JOIN medicine_batches b USING (batch_id)),
c AS (SELECT medicine_id, unnest(generate_series(date_trunc('month', MIN(day)), TIMESTAMP '{last_month}', INTERVAL 1 MONTH)) AS t
      FROM m GROUP BY medicine_id)
SELECT c.medicine_id, last_day(c.t) AS month_end, CAST(SUM(m.q) AS BIGINT) AS units, CAST(SUM(m.v) AS DECIMAL(18,2)) AS value
FROM c JOIN m ON m.medicine_id IS NOT DISTINCT FROM c.medicine_id AND m.day <= last_day(c.t) GROUP BY ALL
"""
