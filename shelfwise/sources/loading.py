"""Typed load of the six stored tables, with a quarantine for rows that cannot be typed.

Each table is read under its fixed schema (older files without ``customer_phone`` read
it as null), every row gets the list of reasons it cannot be typed, and the table is
split into typed rows (DATE batch dates, BOOLEAN flags, money as DECIMAL(18,2) rounded
half-up) and quarantined rows carrying their reasons. Repeated rows are kept as read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import iso_date, money
from shelfwise.sources.tables import REQUIRED_COLUMNS
from shelfwise.sources.versions import load

MONEY_COLUMNS = {"medicine_batches": ["unit_price"], "bills": ["subtotal", "discount", "total_amount"],
                 "bill_items": ["unit_price", "line_total"]}
FLAG_COLUMNS = {"staff": ["is_active"], "medicines": ["is_active"]}
DATE_COLUMNS = {"medicine_batches": ["date_of_adding", "expiry_date"]}


def rejection_reasons(table: str) -> Column:
    """Why a stored row cannot be typed: null required columns, bad flags, bad dates."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED_COLUMNS[table]]
    checks += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(0, 1), F.lit(f"bad_flag_{c}"))
               for c in FLAG_COLUMNS.get(table, [])]
    checks += [F.when(F.col(c).isNotNull() & iso_date(c).isNull(), F.lit(f"bad_date_{c}"))
               for c in DATE_COLUMNS.get(table, [])]
    return F.array_compact(F.array(*checks))


def typed(df: DataFrame, table: str) -> DataFrame:
    """The stored columns converted to their typed forms, in table order."""
    cols = []
    for c in df.columns:
        if c in MONEY_COLUMNS.get(table, []):
            cols.append(money(c).alias(c))
        elif c in FLAG_COLUMNS.get(table, []):
            cols.append((F.col(c) == 1).alias(c))
        elif c in DATE_COLUMNS.get(table, []):
            cols.append(iso_date(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def load_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write typed tables to ``out_dir/typed/<table>`` and bad rows to
    ``out_dir/quarantine/<table>``; return the row counts per table."""
    counts, stored = [], load(spark, root)
    for table in REQUIRED_COLUMNS:
        raw = stored[table].withColumn("_reasons", rejection_reasons(table))
        raw.where(F.size("_reasons") > 0).select(
            F.to_json(F.struct(*[F.col(c) for c in raw.columns if c != "_reasons"])).alias("row"),
            F.array_join("_reasons", ",").alias("reason")).write.mode("errorifexists").parquet(
            f"{out_dir}/quarantine/{table}")
        typed(raw.where(F.size("_reasons") == 0).drop("_reasons"), table).write.mode(
            "errorifexists").parquet(f"{out_dir}/typed/{table}")
        loaded = spark.read.parquet(f"{out_dir}/typed/{table}").count()
        held = spark.read.parquet(f"{out_dir}/quarantine/{table}").count()
        counts.append((table, loaded + held, loaded, held))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")
