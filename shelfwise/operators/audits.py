"""Data-quality audits over the stored tables.

Every audit returns violating rows as ``(check, table_name, row_key, expected, actual)``,
all text, so audits can be unioned into one violations table. Clean tables give no rows.
Each audit is a scan with a filter, a grouped aggregate, or an anti-join; none collects
data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.functions import BILL_NO_PATTERN, iso_date, money, money_text
from shelfwise.operators.stock import stock_by_medicine
from shelfwise.sources.tables import REQUIRED_COLUMNS
from shelfwise.sources.versions import stored_paths

VIOLATION_COLUMNS = ["check", "table_name", "row_key", "expected", "actual"]
VIOLATION_SCHEMA = "check string, table_name string, row_key string, expected string, actual string"


def _text(c) -> Column:
    if isinstance(c, str):
        c = F.lit(c)
    return c.cast("string")


def violations(df: DataFrame, check, table_name, row_key, expected, actual) -> DataFrame:
    """Project rows of ``df`` onto the five violation columns."""
    return df.select(_text(check).alias("check"), _text(table_name).alias("table_name"),
                     _text(row_key).alias("row_key"), _text(expected).alias("expected"),
                     _text(actual).alias("actual"))


def _exploded(df: DataFrame, key: Column, candidates: list[Column], check: str,
              table: str) -> DataFrame:
    """One pass over ``df``: each candidate is a nullable struct(expected, actual)."""
    return (df.select(key.alias("row_key"),
                      F.explode(F.array_compact(F.array(*candidates))).alias("v"))
            .select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                    F.col("row_key").cast("string").alias("row_key"),
                    F.col("v.expected").alias("expected"), F.col("v.actual").alias("actual")))


def _pair(expected, actual) -> Column:
    return F.struct(_text(expected).alias("expected"), _text(actual).alias("actual"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- structure and domains

def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """The six stored tables with the schemas their files carry; None when a table is missing."""
    out: dict[str, DataFrame | None] = {}
    for name, paths in stored_paths(spark, root).items():
        try:
            df = spark.read.parquet(*paths)
            df.schema  # resolves the files now, so a missing table is detected here
            out[name] = df
        except AnalysisException:
            out[name] = None
    return out


def audit_required(spark: SparkSession, raw: dict[str, DataFrame | None]) -> DataFrame:
    """Missing tables or required columns, and nulls in columns declared NOT NULL."""
    structural: list[tuple] = []
    frames: list[DataFrame] = []
    for name, required in REQUIRED_COLUMNS.items():
        df = raw.get(name)
        if df is None:
            structural.append(("audit_required", name, None, "table", "missing"))
            continue
        present = [c for c in required if c in df.columns]
        structural += [("audit_required", name, None, c, "missing")
                       for c in required if c not in df.columns]
        if present:
            key = F.col(df.columns[0])
            frames.append(_exploded(df, key, [F.when(F.col(c).isNull(), _pair(c, "null"))
                                              for c in present], "audit_required", name))
    frames.append(spark.createDataFrame(structural, VIOLATION_SCHEMA))
    return union_all(frames)


def audit_domains(staff: DataFrame, medicines: DataFrame) -> DataFrame:
    """Staff roles other than exactly admin or desk; active flags other than 0 or 1."""
    role = F.col("role")
    bad_role = staff.where(role.isNull() | ~role.isin("admin", "desk"))
    out = [violations(bad_role, "role", "staff", F.col("user_id"), "admin|desk",
                      F.coalesce(role, F.lit("null")))]
    for name, df, key in (("staff", staff, "user_id"), ("medicines", medicines, "medicine_id")):
        flag = F.col("is_active")
        bad = df.where(flag.isNull() | ~flag.isin(0, 1))
        out.append(violations(bad, "active_flag", name, F.col(key), "0|1",
                              F.coalesce(flag.cast("string"), F.lit("null"))))
    return union_all(out)


UNIQUE_COLUMNS = [("staff", "user_id"), ("staff", "username"), ("medicines", "medicine_id"),
                  ("medicine_batches", "batch_id"), ("bills", "bill_id"), ("bills", "bill_no"),
                  ("bill_items", "bill_item_id"), ("stock_movements", "movement_id")]


def audit_unique(t) -> DataFrame:
    """Values occurring more than once in a key column, compared exactly; nulls ignored."""
    out = []
    for table, col in UNIQUE_COLUMNS:
        counts = (t[table].where(F.col(col).isNotNull()).groupBy(col).count()
                  .where(F.col("count") > 1))
        out.append(violations(counts, "unique", table, F.col(col), col, F.col("count")))
    return union_all(out)


# ---------------------------------------------------------------- cross-table consistency

def audit_ledger(batches: DataFrame, movements: DataFrame, strict: bool = True) -> DataFrame:
    """Batches whose stored balance disagrees with the sum of their movements.

    Strict mode reports any difference; otherwise only a ledger below the balance.
    """
    ledger = (movements.where(F.col("batch_id").isNotNull()).groupBy("batch_id")
              .agg(F.sum("quantity_change").alias("ledger")))
    b = (batches.select("batch_id", "quantity_available").join(ledger, "batch_id", "left")
         .withColumn("ledger", F.coalesce("ledger", F.lit(0))))
    bad = (F.col("ledger") != F.col("quantity_available")) if strict else (
        F.col("ledger") < F.col("quantity_available"))
    return violations(b.where(bad), "ledger", "medicine_batches", F.col("batch_id"),
                      F.col("ledger"), F.col("quantity_available"))


def audit_bill_totals(bills: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Bills whose subtotal differs from their lines, or total from subtotal minus discount."""
    lines = bill_items.groupBy("bill_id").agg(F.sum(money("line_total")).alias("lines"))
    b = (bills.select("bill_id", money("subtotal").alias("subtotal"),
                      money("discount").alias("discount"), money("total_amount").alias("total"))
         .join(lines, "bill_id", "left")
         .withColumn("lines", F.coalesce("lines", F.lit(0)).cast("decimal(18,2)"))
         .withColumn("net", (F.col("subtotal") - F.col("discount")).cast("decimal(18,2)")))
    checks = F.array_compact(F.array(
        F.when(~F.col("subtotal").eqNullSafe(F.col("lines")), F.struct(
            F.lit("subtotal").alias("check"), money_text("lines").alias("expected"),
            money_text("subtotal").alias("actual"))),
        F.when(~F.col("total").eqNullSafe(F.col("net")), F.struct(
            F.lit("total").alias("check"), money_text("net").alias("expected"),
            money_text("total").alias("actual")))))
    return (b.select("bill_id", F.explode(checks).alias("v"))
            .select(F.col("v.check").alias("check"), F.lit("bills").alias("table_name"),
                    F.col("bill_id").cast("string").alias("row_key"),
                    F.col("v.expected").alias("expected"), F.col("v.actual").alias("actual")))



def audit_line_totals(bill_items: DataFrame) -> DataFrame:
    """Bill lines whose total is not quantity times unit price (both rounded to cents)."""
    i = bill_items.select("bill_item_id", (F.col("quantity") * money("unit_price"))
                          .cast("decimal(18,2)").alias("expected"),
                          money("line_total").alias("actual"))
    return violations(i.where(~F.col("expected").eqNullSafe(F.col("actual"))), "line_total",
                      "bill_items", F.col("bill_item_id"), money_text("expected"),
                      money_text("actual"))


def audit_stock_rollup(medicines: DataFrame, batches: DataFrame, stock: DataFrame,
                       as_of) -> DataFrame:
    """Rows of a published stock table that differ from the sum of unexpired batches."""
    correct = (medicines.select("medicine_id").distinct()
               .join(stock_by_medicine(batches, as_of).select("medicine_id", "total_stock"),
                     "medicine_id", "left")
               .select("medicine_id", F.coalesce("total_stock", F.lit(0)).alias("want"),
                       F.lit(True).alias("in_catalogue")))
    published = stock.select("medicine_id", F.col("total_stock").alias("have"),
                             F.lit(True).alias("in_stock"))
    j = correct.join(published, "medicine_id", "full_outer")
    bad = j.where(F.col("in_catalogue").isNull() | F.col("in_stock").isNull()
                  | ~F.col("want").eqNullSafe(F.col("have")))
    expected = F.when(F.col("in_catalogue").isNull(), F.lit("missing")).otherwise(
        F.col("want").cast("string"))
    actual = F.when(F.col("in_stock").isNull(), F.lit("missing")).otherwise(
        F.coalesce(F.col("have").cast("string"), F.lit("null")))
    return violations(bad, "stock_rollup", "stock", F.col("medicine_id"), expected, actual)


# child table, child column, parent table, parent key
RELATIONS = [
    ("medicine_batches", "medicine_id", "medicines", "medicine_id"),
    ("bill_items", "bill_id", "bills", "bill_id"),
    ("bill_items", "medicine_id", "medicines", "medicine_id"),
    ("bill_items", "batch_id", "medicine_batches", "batch_id"),
    ("stock_movements", "medicine_id", "medicines", "medicine_id"),
    ("stock_movements", "batch_id", "medicine_batches", "batch_id"),
    ("bills", "created_by", "staff", "user_id"),
    ("stock_movements", "created_by", "staff", "user_id"),
]

FIRST_COLUMN = {"staff": "user_id", "medicines": "medicine_id", "medicine_batches": "batch_id",
                "bills": "bill_id", "bill_items": "bill_item_id",
                "stock_movements": "movement_id"}


def audit_orphans(t) -> DataFrame:
    """Non-null foreign keys that name no parent row, over all eight declared relations."""
    out = []
    for child, col, parent, key in RELATIONS:
        c = t[child].select(F.col(FIRST_COLUMN[child]).alias("_row"), F.col(col).alias("_fk"))
        p = t[parent].select(F.col(key).alias("_fk"))
        if parent == "staff":
            p = F.broadcast(p)
        missing = c.where(F.col("_fk").isNotNull()).join(p, "_fk", "left_anti")
        out.append(violations(missing, "orphan", child, F.col("_row"), col, F.col("_fk")))
    return union_all(out)


def audit_number_formats(batches: DataFrame, medicines: DataFrame, bills: DataFrame) -> DataFrame:
    """Batch numbers not built from dates and current name; malformed bill numbers."""
    b = batches.join(medicines.select("medicine_id", "name"), "medicine_id")
    prefix = F.concat(F.col("date_of_adding"), F.lit("_"), F.col("name"))
    ok = (F.col("batch_no").startswith(prefix)
          & F.col("batch_no").endswith(F.col("expiry_date")))
    bad_batch = violations(b.where(~F.coalesce(ok, F.lit(False))), "batch_no", "medicine_batches",
                           F.col("batch_id"), prefix, F.col("batch_no"))
    bill_ok = F.coalesce(F.col("bill_no").rlike(BILL_NO_PATTERN), F.lit(False))
    bad_bill = violations(bills.where(~bill_ok), "bill_no", "bills", F.col("bill_id"),
                          "INV-yyyyMMddHHmmss", F.col("bill_no"))
    return bad_batch.unionByName(bad_bill)


NON_NEGATIVE = {
    "medicine_batches": ("batch_id", [("quantity_available", False), ("unit_price", True)]),
    "bill_items": ("bill_item_id", [("unit_price", True), ("line_total", True)]),
    "bills": ("bill_id", [("subtotal", True), ("total_amount", True)]),
    "medicines": ("medicine_id", [("reorder_level", False)]),
}


def audit_non_negative(t) -> DataFrame:
    """Negative quantities, prices, totals and reorder levels; money rounded to cents first."""
    out = []
    for table, (key, cols) in NON_NEGATIVE.items():
        cands = []
        for c, is_money in cols:
            v = money(c) if is_money else F.col(c)
            cands.append(F.when(v < 0, _pair(c, v.cast("string"))))
        out.append(_exploded(t[table], F.col(key), cands, "non_negative", table))
    return union_all(out)


def audit_discounts(bills: DataFrame) -> DataFrame:
    """Bills whose discount exceeds their subtotal (equal is allowed)."""
    b = bills.select("bill_id", money("subtotal").alias("s"), money("discount").alias("d"))
    return violations(b.where(F.col("d") > F.col("s")), "discount", "bills", F.col("bill_id"),
                      money_text("s"), money_text("d"))


def audit_batch_dates(batches: DataFrame) -> DataFrame:
    """Batch dates that are not valid YYYY-MM-DD days, and expiries not after the date added."""
    added, expiry = iso_date("date_of_adding"), iso_date("expiry_date")
    bad = _exploded(batches, F.col("batch_id"), [
        F.when(added.isNull(), _pair("date_of_adding", F.col("date_of_adding"))),
        F.when(expiry.isNull(), _pair("expiry_date", F.col("expiry_date"))),
    ], "bad_date", "medicine_batches")
    order = batches.where(added.isNotNull() & expiry.isNotNull() & (expiry <= added))
    order = violations(order, "date_order", "medicine_batches", F.col("batch_id"),
                       "expiry after date_of_adding",
                       F.concat_ws(" / ", F.col("date_of_adding"), F.col("expiry_date")))
    return bad.unionByName(order)


def lines_without_sale(bill_items: DataFrame, movements: DataFrame) -> DataFrame:
    """Bill lines with no sale movement for their bill, medicine, batch and negated quantity."""
    sales = (movements.where(F.col("movement_type") == "sale")
             .select(F.col("reference_id").alias("bill_id"), "medicine_id", "batch_id",
                     (-F.col("quantity_change")).alias("quantity")))
    return bill_items.join(sales, ["bill_id", "medicine_id", "batch_id", "quantity"], "left_anti")


def audit_sale_movements(bill_items: DataFrame, movements: DataFrame) -> DataFrame:
    """Bill lines that the ledger does not explain."""
    return violations(lines_without_sale(bill_items, movements), "sale_movement", "bill_items",
                      F.col("bill_item_id"), "sale movement", "missing")


def batches_without_receipt(batches: DataFrame, movements: DataFrame) -> DataFrame:
    """Batches with no stock_added movement for their batch and current medicine."""
    receipts = (movements.where(F.col("movement_type") == "stock_added")
                .select("batch_id", "medicine_id"))
    return batches.join(receipts, ["batch_id", "medicine_id"], "left_anti")


def audit_receipt_movements(batches: DataFrame, movements: DataFrame) -> DataFrame:
    """Batches whose arrival the ledger does not show."""
    return violations(batches_without_receipt(batches, movements), "receipt_movement", "medicine_batches",
                      F.col("batch_id"), "stock_added movement", "missing")


def all_audits(spark: SparkSession, t, raw: dict[str, DataFrame | None], as_of,
               stock: DataFrame | None) -> DataFrame:
    """Every audit over the stored tables, unioned without removing repeats.

    Missing tables are reported by the first audit; those that read them are left out.
    """
    every = set(REQUIRED_COLUMNS)
    checks = [
        ({"staff", "medicines"}, lambda: audit_domains(t.staff, t.medicines)),
        (every, lambda: audit_unique(t)),
        ({"medicine_batches", "stock_movements"}, lambda: audit_ledger(t.medicine_batches, t.stock_movements)),
        ({"bills", "bill_items"}, lambda: audit_bill_totals(t.bills, t.bill_items)),
        ({"bill_items"}, lambda: audit_line_totals(t.bill_items)),
        ({"medicines", "medicine_batches"}, lambda: audit_stock_rollup(t.medicines, t.medicine_batches, stock, as_of)),
        (every, lambda: audit_orphans(t)),
        ({"medicine_batches", "medicines", "bills"},
         lambda: audit_number_formats(t.medicine_batches, t.medicines, t.bills)),
        (every, lambda: audit_non_negative(t)),
        ({"bills"}, lambda: audit_discounts(t.bills)),
        ({"medicine_batches"}, lambda: audit_batch_dates(t.medicine_batches)),
        ({"bill_items", "stock_movements"}, lambda: audit_sale_movements(t.bill_items, t.stock_movements)),
        ({"medicine_batches", "stock_movements"},
         lambda: audit_receipt_movements(t.medicine_batches, t.stock_movements)),
    ]
    present = {name for name, df in raw.items() if df is not None}
    return union_all([audit_required(spark, raw), *(check() for needed, check in checks if needed <= present)])


# Reference SQL (DuckDB, tables as views) used by the tests.
_C = "CAST(round(CAST({x} AS DECIMAL(38,9)), 2) AS DECIMAL(18,2))"

AUDIT_LEDGER_SQL = """
WITH l AS (SELECT batch_id, SUM(quantity_change) AS ledger FROM stock_movements
           WHERE batch_id IS NOT NULL GROUP BY batch_id)
SELECT 'ledger' AS "check", 'medicine_batches' AS table_name, CAST(b.batch_id AS VARCHAR) AS row_key,
       CAST(COALESCE(l.ledger, 0) AS VARCHAR) AS expected, CAST(b.quantity_available AS VARCHAR) AS actual
FROM medicine_batches b LEFT JOIN l USING (batch_id)
WHERE COALESCE(l.ledger, 0) <> b.quantity_available
"""

AUDIT_LINE_TOTALS_SQL = f"""
WITH i AS (SELECT bill_item_id, CAST(quantity * {_C.format(x="unit_price")} AS DECIMAL(18,2)) AS e,
                  {_C.format(x="line_total")} AS a FROM bill_items)
SELECT 'line_total' AS "check", 'bill_items' AS table_name, CAST(bill_item_id AS VARCHAR) AS row_key,
       CAST(e AS VARCHAR) AS expected, CAST(a AS VARCHAR) AS actual
FROM i WHERE e IS DISTINCT FROM a
"""

AUDIT_DISCOUNTS_SQL = f"""
SELECT 'discount' AS "check", 'bills' AS table_name, CAST(bill_id AS VARCHAR) AS row_key,
       CAST({_C.format(x="subtotal")} AS VARCHAR) AS expected, CAST({_C.format(x="discount")} AS VARCHAR) AS actual
FROM bills WHERE {_C.format(x="discount")} > {_C.format(x="subtotal")}
"""

AUDIT_BILL_TOTALS_SQL = f"""
WITH l AS (SELECT bill_id, SUM({_C.format(x="line_total")}) AS lines FROM bill_items GROUP BY bill_id),
b AS (SELECT bill_id, {_C.format(x="subtotal")} AS s, {_C.format(x="discount")} AS d,
             {_C.format(x="total_amount")} AS t, CAST(COALESCE(l.lines, 0) AS DECIMAL(18,2)) AS lines
      FROM bills LEFT JOIN l USING (bill_id))
SELECT 'subtotal' AS "check", 'bills' AS table_name, CAST(bill_id AS VARCHAR) AS row_key,
       CAST(lines AS VARCHAR) AS expected, CAST(s AS VARCHAR) AS actual FROM b WHERE s IS DISTINCT FROM lines
UNION ALL
SELECT 'total', 'bills', CAST(bill_id AS VARCHAR), CAST(CAST(s - d AS DECIMAL(18,2)) AS VARCHAR), CAST(t AS VARCHAR)
FROM b WHERE t IS DISTINCT FROM CAST(s - d AS DECIMAL(18,2))
"""

AUDIT_RECEIPT_MOVEMENTS_SQL = """
SELECT 'receipt_movement' AS "check", 'medicine_batches' AS table_name, CAST(batch_id AS VARCHAR) AS row_key,
       'stock_added movement' AS expected, 'missing' AS actual
FROM medicine_batches b
WHERE NOT EXISTS (SELECT 1 FROM stock_movements s WHERE s.movement_type = 'stock_added'
                  AND s.batch_id = b.batch_id AND s.medicine_id = b.medicine_id)
"""

AUDIT_SALE_MOVEMENTS_SQL = """
SELECT 'sale_movement' AS "check", 'bill_items' AS table_name, CAST(bill_item_id AS VARCHAR) AS row_key,
       'sale movement' AS expected, 'missing' AS actual
FROM bill_items i
WHERE NOT EXISTS (SELECT 1 FROM stock_movements s WHERE s.movement_type = 'sale'
                  AND s.reference_id = i.bill_id AND s.medicine_id = i.medicine_id
                  AND s.batch_id = i.batch_id AND s.quantity_change = -i.quantity)
"""

AUDIT_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT 'unique' AS \"check\", '{t}' AS table_name, CAST({c} AS VARCHAR) AS row_key, '{c}' AS expected, "
    f"CAST(COUNT(*) AS VARCHAR) AS actual FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, c in UNIQUE_COLUMNS)

AUDIT_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT 'orphan' AS \"check\", '{child}' AS table_name, CAST(c.{FIRST_COLUMN[child]} AS VARCHAR) AS row_key, "
    f"'{col}' AS expected, CAST(c.{col} AS VARCHAR) AS actual FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})"
    for child, col, parent, key in RELATIONS)

AUDIT_DOMAINS_SQL = """
SELECT 'role' AS "check", 'staff' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'admin|desk' AS expected,
       COALESCE(role, 'null') AS actual FROM staff WHERE role IS NULL OR role NOT IN ('admin', 'desk')
UNION ALL
SELECT 'active_flag', 'staff', CAST(user_id AS VARCHAR), '0|1', COALESCE(CAST(is_active AS VARCHAR), 'null')
FROM staff WHERE is_active IS NULL OR is_active NOT IN (0, 1)
UNION ALL
SELECT 'active_flag', 'medicines', CAST(medicine_id AS VARCHAR), '0|1', COALESCE(CAST(is_active AS VARCHAR), 'null')
FROM medicines WHERE is_active IS NULL OR is_active NOT IN (0, 1)
"""
