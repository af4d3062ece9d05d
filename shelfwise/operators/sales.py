"""Sales reports: summary, gap-filled series, best sellers and dashboard figures.

Date windows are applied to ``created_at`` as timestamp ranges, so they reach the Parquet
scan as pushed filters. Series are gap-filled by joining a small calendar (24 hours or
the requested days) to the grouped bills, never by looping on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, as_date, medicine_label, money
from shelfwise.operators.alerts import expiring_batches
from shelfwise.operators.stock import low_stock

REPORT_WINDOW_DAYS = 30


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def created_between(bills: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose UTC date of ``created_at`` lies in ``[start, end]``; either bound optional."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("created_at") >= _ts(_day(start)))
    if end is not None:
        cond = cond & (F.col("created_at") < _ts(_day(end) + dt.timedelta(days=1)))
    return bills.where(cond)


def report_window(bills: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """The report window: from ``as_of - 30`` days with no upper bound, unless bounds are given."""
    if start is None and end is None:
        return created_between(bills, _day(as_of) - dt.timedelta(days=REPORT_WINDOW_DAYS), None)
    return created_between(bills, start, end)


def _total(c: str = "total_amount") -> Column:
    return F.coalesce(F.sum(money(c)), F.lit(0)).cast(MONEY)


def sales_summary(bills: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """One row: total sales, bill count and average bill in the report window."""
    return (report_window(bills, as_of, start, end)
            .agg(_total().alias("total_sales"), F.count(F.lit(1)).alias("total_bills"))
            .select("total_sales", "total_bills",
                    F.coalesce(F.round(F.try_divide(F.col("total_sales"), F.col("total_bills")), 2),
                               F.lit(0)).cast(MONEY).alias("avg_bill")))


def hourly_sales(spark: SparkSession, bills: DataFrame, as_of) -> DataFrame:
    """24 rows, one per hour of the UTC day ``as_of``, zero-filled."""
    day = _day(as_of)
    per_hour = (created_between(bills, day, day)
                .groupBy(F.hour("created_at").alias("hour"))
                .agg(_total().alias("sales"), F.count(F.lit(1)).alias("bills")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(per_hour, "hour", "left")
            .select("hour", F.format_string("%02d:00", F.col("hour")).alias("label"),
                    F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
                    F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills")))


def daily_sales(spark: SparkSession, bills: DataFrame, start, end) -> DataFrame:
    """One zero-filled row per day from ``start`` to ``end`` inclusive, labelled ``dd MMM``."""
    start, end = _day(start), _day(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    per_day = (created_between(bills, start, end)
               .groupBy(F.to_date("created_at").alias("day"))
               .agg(_total().alias("sales"), F.count(F.lit(1)).alias("bills")))
    days = spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end))).alias("day"))
    return (days.join(per_day, "day", "left")
            .select("day", F.date_format("day", "dd MMM").alias("label"),
                    F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
                    F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills")))


def weekly_sales(spark: SparkSession, bills: DataFrame, as_of) -> DataFrame:
    """The seven days ending on ``as_of``."""
    day = _day(as_of)
    return daily_sales(spark, bills, day - dt.timedelta(days=6), day)


def monthly_sales(spark: SparkSession, bills: DataFrame, as_of) -> DataFrame:
    """The thirty days ending on ``as_of``."""
    day = _day(as_of)
    return daily_sales(spark, bills, day - dt.timedelta(days=29), day)


def units_by_medicine(bill_items: DataFrame, bills: DataFrame, medicines: DataFrame, as_of,
                      start=None, end=None) -> DataFrame:
    """Units sold per existing medicine over lines of bills in the report window.

    The window's bill ids semi-join the lines, then lines are summed per medicine with a
    map-side partial aggregate, so a best-selling medicine never gathers its raw lines
    in one task.
    """
    window_bills = report_window(bills, as_of, start, end).select("bill_id")
    units = (bill_items.join(window_bills, "bill_id", "left_semi")
             .groupBy("medicine_id").agg(F.sum("quantity").alias("qty")))
    return (units.join(medicines.select("medicine_id", "name", "strength"), "medicine_id")
            .select("medicine_id", medicine_label("name", "strength").alias("medicine"),
                    F.col("qty").cast("bigint").alias("qty")))


def top_medicines(bill_items: DataFrame, bills: DataFrame, medicines: DataFrame, as_of,
                  k: int = 5, start=None, end=None) -> DataFrame:
    """The ``k`` best sellers by units, ties broken by lower medicine id."""
    top = (units_by_medicine(bill_items, bills, medicines, as_of, start, end)
           .orderBy(F.col("qty").desc(), F.col("medicine_id").asc())
           .limit(k))
    # The ranked set holds at most k rows, so numbering it needs no partitioning.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("qty").desc(), F.col("medicine_id").asc())).cast("int"))
    return ranked.select("rank", "medicine_id", "medicine", "qty")


def items_sold(bill_items: DataFrame, bills: DataFrame, medicines: DataFrame, as_of,
               k: int = 5) -> DataFrame:
    """Units of the top ``k`` sellers only, as the dashboard shows them."""
    return (top_medicines(bill_items, bills, medicines, as_of, k)
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("top_k_units")))


def dashboard_kpis(spark: SparkSession, medicines: DataFrame, batches: DataFrame,
                   bills: DataFrame, bill_items: DataFrame, as_of, k: int = 5) -> DataFrame:
    """One row of dashboard figures, each a scalar subquery over its own aggregate."""
    active = medicines.where(F.col("is_active") == 1).agg(F.count(F.lit(1)))
    low = low_stock(medicines, batches, as_of).agg(F.count(F.lit(1)))
    expiring = expiring_batches(batches, medicines, as_of, 90).agg(F.count(F.lit(1)))
    recent = sales_summary(bills, as_of).select("total_sales")
    top_units = items_sold(bill_items, bills, medicines, as_of, k)
    return spark.range(1).select(
        active.scalar().cast("bigint").alias("active_medicines"),
        low.scalar().cast("bigint").alias("low_stock_medicines"),
        expiring.scalar().cast("bigint").alias("expiring_batches"),
        recent.scalar().cast(MONEY).alias("recent_sales"),
        top_units.scalar().cast("bigint").alias("top_k_units"))


def _series(df: DataFrame, order_col: str, fields) -> DataFrame:
    """A bounded series folded into one ordered array of structs."""
    return df.agg(F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_k"), *fields))),
        lambda x: F.struct(*[x[f] for f in fields])).alias("v"))


def sales_report(spark: SparkSession, bills: DataFrame, bill_items: DataFrame,
                 medicines: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The whole report for a day as one nested row.

    The week is sliced from the month's daily series, so bills are grouped per day once.
    """
    day = _day(as_of)
    summary = sales_summary(bills, as_of).select(
        F.struct("total_sales", "total_bills", "avg_bill").alias("v"))
    today = _series(hourly_sales(spark, bills, as_of), "hour", ["label", "sales", "bills"])
    month_rows = monthly_sales(spark, bills, as_of)
    month = _series(month_rows, "day", ["label", "sales", "bills"])
    week = _series(month_rows.where(F.col("day") >= as_date(day - dt.timedelta(days=6))),
                   "day", ["label", "sales", "bills"])
    top = _series(top_medicines(bill_items, bills, medicines, as_of, k), "rank",
                  ["medicine", "qty"])
    return spark.range(1).select(
        summary.scalar().alias("summary"), today.scalar().alias("today"),
        week.scalar().alias("week"), month.scalar().alias("month"),
        top.scalar().alias("top"))


# Reference SQL (DuckDB, tables as views) used by the tests; parameters are filled in.
_CENTS = "CAST(round(CAST(total_amount AS DECIMAL(38,9)), 2) AS DECIMAL(18,2))"

SALES_SUMMARY_SQL = f"""
SELECT CAST(COALESCE(SUM({_CENTS}), 0) AS DECIMAL(18,2)) AS total_sales, COUNT(*) AS total_bills,
       CAST(COALESCE(round(SUM({_CENTS}) / NULLIF(COUNT(*), 0), 2), 0) AS DECIMAL(18,2)) AS avg_bill
FROM bills WHERE CAST(created_at AS DATE) >= DATE '{{as_of}}' - INTERVAL 30 DAY
"""

HOURLY_SALES_SQL = f"""
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
s AS (SELECT CAST(hour(created_at) AS INTEGER) AS hour, SUM({_CENTS}) AS sales, COUNT(*) AS bills
      FROM bills WHERE CAST(created_at AS DATE) = DATE '{{as_of}}' GROUP BY 1)
SELECT h.hour, lpad(CAST(h.hour AS VARCHAR), 2, '0') || ':00' AS label,
       CAST(COALESCE(s.sales, 0) AS DECIMAL(18,2)) AS sales, CAST(COALESCE(s.bills, 0) AS BIGINT) AS bills
FROM h LEFT JOIN s USING (hour)
"""

DAILY_SALES_SQL = f"""
WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{{start}}', DATE '{{end}}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
s AS (SELECT CAST(created_at AS DATE) AS day, SUM({_CENTS}) AS sales, COUNT(*) AS bills FROM bills GROUP BY 1)
SELECT d.day, strftime(d.day, '%d %b') AS label, CAST(COALESCE(s.sales, 0) AS DECIMAL(18,2)) AS sales,
       CAST(COALESCE(s.bills, 0) AS BIGINT) AS bills
FROM d LEFT JOIN s USING (day)
"""

TOP_MEDICINES_SQL = """
WITH w AS (SELECT bill_id FROM bills WHERE CAST(created_at AS DATE) >= DATE '{as_of}' - INTERVAL 30 DAY),
u AS (SELECT i.medicine_id, SUM(i.quantity) AS qty FROM bill_items i JOIN w USING (bill_id) GROUP BY 1),
r AS (SELECT u.medicine_id, m.name || ' ' || COALESCE(m.strength, '') AS medicine, CAST(u.qty AS BIGINT) AS qty,
             CAST(row_number() OVER (ORDER BY u.qty DESC, u.medicine_id) AS INTEGER) AS rank
      FROM u JOIN medicines m USING (medicine_id))
SELECT rank, medicine_id, medicine, qty FROM r WHERE rank <= {k}
"""

ITEMS_SOLD_SQL = ("SELECT CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS top_k_units FROM ("
                  + TOP_MEDICINES_SQL + ")")
