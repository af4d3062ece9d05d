"""Every audit is empty on a clean shop and reports the defect planted for it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_tables import AS_OF, orders, seed
from shelfwise.operators import audits, stock
from shelfwise.plans import posting


@pytest.fixture(scope="module")
def clean(spark):
    """The seed shop after two posted sales, as stored tables."""
    t = seed(spark)
    run = posting.post(spark, t, orders(spark, [(1, 0, [(1, 40, None)], 10.0, 1),
                                                (2, 5, [(2, 7, None), (4, 2, 6)], 0.0, 2)]), AS_OF)
    t = posting.with_run(t, {"bills": run.bills, "bill_items": run.bill_items,
                             "stock_movements": run.movements, "medicine_batches": run.batches})
    return t.replace(**{n: spark.createDataFrame(t[n].collect(), t[n].schema)
                        for n in ("bills", "bill_items", "stock_movements", "medicine_batches")})


def _raw(t):
    return {n: t[n] for n in audits.REQUIRED_COLUMNS}


def _all(spark, t):
    published = stock.stock_on_hand(t.medicines, t.medicine_batches, AS_OF)
    return audits.all_audits(spark, t, _raw(t), AS_OF, published)


def _found(df):
    return {(r.check, r.table_name, r.row_key, r.expected, r.actual) for r in df.collect()}


def _edit(t, table, where, **values):
    df = t[table]
    for col, v in values.items():
        df = df.withColumn(col, F.when(F.expr(where), F.lit(v).cast(df.schema[col].dataType))
                           .otherwise(F.col(col)))
    return t.replace(**{table: df})


def test_clean_shop_has_no_violations(spark, clean):
    assert _all(spark, clean).count() == 0


def test_required_columns_and_tables(spark, clean):
    t = _edit(clean, "medicines", "medicine_id = 2", name=None)
    raw = _raw(t)
    raw["bill_items"] = None
    found = _found(audits.audit_required(spark, raw))
    assert ("audit_required", "medicines", "2", "name", "null") in found
    assert ("audit_required", "bill_items", None, "table", "missing") in found


def test_domains(clean):
    t = _edit(clean, "staff", "user_id = 2", role="Admin")
    t = _edit(t, "medicines", "medicine_id = 3", is_active=2)
    found = _found(audits.audit_domains(t.staff, t.medicines))
    assert found == {("role", "staff", "2", "admin|desk", "Admin"),
                     ("active_flag", "medicines", "3", "0|1", "2")}


def test_unique(clean):
    t = _edit(clean, "staff", "user_id = 2", username="mira")
    found = _found(audits.audit_unique(t))
    assert found == {("unique", "staff", "mira", "username", "2")}
    first = t.bills.orderBy("bill_id").first().bill_no
    t = _edit(t, "bills", "true", bill_no=first)
    assert ("unique", "bills", first, "bill_no", "2") in _found(audits.audit_unique(t))


def test_ledger_modes(clean):
    raised = _edit(clean, "medicine_batches", "batch_id = 1", quantity_available=34)
    lowered = _edit(clean, "medicine_batches", "batch_id = 1", quantity_available=32)
    assert _found(audits.audit_ledger(raised.medicine_batches, raised.stock_movements)) == {
        ("ledger", "medicine_batches", "1", "33", "34")}
    assert audits.audit_ledger(raised.medicine_batches, raised.stock_movements, strict=False).count() == 1
    assert audits.audit_ledger(lowered.medicine_batches, lowered.stock_movements).count() == 1
    assert audits.audit_ledger(lowered.medicine_batches, lowered.stock_movements, strict=False).count() == 0


def test_bill_and_line_totals(clean):
    bill = clean.bills.orderBy("bill_id").first()
    t = _edit(clean, "bills", f"bill_id = {bill.bill_id}", subtotal=bill.subtotal + 0.01)
    found = _found(audits.audit_bill_totals(t.bills, t.bill_items))
    assert {c for c, *_ in found} == {"subtotal", "total"}
    item = clean.bill_items.orderBy("bill_item_id").first()
    t = _edit(clean, "bill_items", f"bill_item_id = {item.bill_item_id}", line_total=item.line_total - 0.01)
    assert audits.audit_line_totals(t.bill_items).count() == 1


def test_stock_rollup_counts_only_unexpired(spark, clean):
    wrong = stock.stock_on_hand(clean.medicines, clean.medicine_batches, AS_OF).withColumn(
        "total_stock", F.when(F.col("medicine_id") == 5, F.col("total_stock") + 1).otherwise(F.col("total_stock")))
    found = _found(audits.audit_stock_rollup(clean.medicines, clean.medicine_batches, wrong, AS_OF))
    assert found == {("stock_rollup", "stock", "5", "14", "15")}
    missing = wrong.where("medicine_id <> 2")
    assert ("stock_rollup", "stock", "2", "33", "missing") in _found(
        audits.audit_stock_rollup(clean.medicines, clean.medicine_batches, missing, AS_OF))


def test_orphans_for_every_relation(clean):
    t = _edit(clean, "medicine_batches", "batch_id = 6", medicine_id=99)
    t = _edit(t, "bills", "true", created_by=77)
    t = _edit(t, "bill_items", "true", batch_id=555)
    t = _edit(t, "stock_movements", "movement_id = 1", batch_id=888, medicine_id=98, created_by=66)
    expected = {(tbl, col) for tbl, col, _, _ in audits.RELATIONS} - {("bill_items", "bill_id"),
                                                                     ("bill_items", "medicine_id")}
    found = {(r.table_name, r.expected) for r in audits.audit_orphans(t).collect()}
    assert expected <= found


def test_number_formats(clean):
    t = _edit(clean, "medicines", "medicine_id = 3", name="Quillam Plus")
    bill = clean.bills.orderBy("bill_id").first()
    t = _edit(t, "bills", f"bill_id = {bill.bill_id}", bill_no="INV-2026061910000")
    found = {(r.check, r.row_key) for r in audits.audit_number_formats(t.medicine_batches, t.medicines, t.bills).collect()}
    assert found == {("batch_no", "5"), ("bill_no", str(bill.bill_id))}


def test_non_negative_discount_and_dates(clean):
    t = _edit(clean, "medicine_batches", "batch_id = 3", quantity_available=-10)
    t = _edit(t, "medicines", "medicine_id = 4", reorder_level=-1)
    found = {(r.table_name, r.row_key, r.expected) for r in audits.audit_non_negative(t).collect()}
    assert found == {("medicine_batches", "3", "quantity_available"), ("medicines", "4", "reorder_level")}
    bill = clean.bills.orderBy("bill_id").first()
    t = _edit(clean, "bills", f"bill_id = {bill.bill_id}", discount=bill.subtotal + 1)
    assert audits.audit_discounts(t.bills).count() == 1
    t = _edit(clean, "medicine_batches", "batch_id = 2", date_of_adding="2024-02-30")
    t = _edit(t, "medicine_batches", "batch_id = 5", expiry_date="2024-06-01")
    found = {(r.check, r.row_key) for r in audits.audit_batch_dates(t.medicine_batches).collect()}
    assert found == {("bad_date", "2"), ("date_order", "5")}


def test_missing_ledger_entries(clean):
    sale = clean.stock_movements.where("movement_type = 'sale'").orderBy("movement_id").first()
    t = clean.replace(stock_movements=clean.stock_movements.where(f"movement_id <> {sale.movement_id}"))
    assert audits.audit_sale_movements(t.bill_items, t.stock_movements).count() == 1
    t = clean.replace(stock_movements=clean.stock_movements.where("movement_id <> 4"))
    assert _found(audits.audit_receipt_movements(t.medicine_batches, t.stock_movements)) == {
        ("receipt_movement", "medicine_batches", "4", "stock_added movement", "missing")}


def test_nightly_audit_unions_every_check(spark, clean):
    t = _edit(clean, "medicines", "medicine_id = 3", is_active=2)
    t = _edit(t, "medicine_batches", "batch_id = 2", date_of_adding="2024-02-30")
    checks = {r.check for r in _all(spark, t).collect()}
    assert {"active_flag", "bad_date", "batch_no"} <= checks
