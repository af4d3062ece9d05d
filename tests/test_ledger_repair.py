"""A repaired ledger explains every sale, receipt and balance, and is repaired only once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from helpers import spark_rows, sql_rows
from shelfwise import jobs
from shelfwise.operators import ledger
from shelfwise.plans import repair
from shelfwise.sources import ALL_SCHEMAS, load


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_repair_adds_what_is_missing_and_nothing_twice(spark, data_dir, size):
    root, shop = str(data_dir / size), tempfile.mkdtemp(prefix="shop-") + "/shop"
    want = sql_rows(root, repair.REPAIR_LEDGER_SQL)
    assert want and spark_rows(jobs.repair_ledger(spark, root, shop_dir=shop)) == want
    old, new = load(spark, root), load(spark, shop)
    assert spark_rows(new.medicine_batches) == spark_rows(old.medicine_batches)
    assert not spark_rows(old.stock_movements) - spark_rows(new.stock_movements)
    assert new.stock_movements.count() == new.stock_movements.select("movement_id").distinct().count()
    known = {r.medicine_id for r in old.medicines.collect()}
    of_known = {str(b.batch_id) for b in old.medicine_batches.collect() if b.medicine_id in known}
    for audit in (jobs.audit_ledger, jobs.audit_receipt_movements):
        assert not of_known & {r.row_key for r in audit(spark, shop).collect()}
    assert jobs.repair_ledger(spark, shop).count() == 0


def test_earlier_batches_in_stock_at_every_distance_in_time(spark):
    """Made-up stock of one medicine: a batch counts from its arrival until it is empty or expired."""
    at = lambda *a: dt.datetime(2026, *a)
    batches = [(k, 1, f"B{k}", 0, "2025-12-01", expiry, 1.0, None, at(1, 1)) for k, expiry in
               [(1, "2026-03-01"), (2, "2026-05-01"), (3, "2026-05-01"), (4, "2027-01-01"), (5, "bad")]]
    move = lambda k, batch, change, when: (k, 1, batch, "adjustment", change, None, None, None, when)
    moves = [move(1, 1, 5, at(1, 1)), move(2, 3, 7, at(1, 1)), move(3, 2, 4, at(4, 1, 12)), move(4, 2, -4, at(4, 1, 12, 0, 1)),
             move(5, 4, 9, at(1, 1)), move(6, 5, 9, at(1, 1)), move(7, 3, -7, at(4, 20))]
    sold = {1: at(1, 1), 2: at(3, 1, 23, 59, 59), 3: at(3, 2), 4: at(4, 1, 12), 5: at(4, 1, 12, 0, 1), 6: at(4, 20), 7: at(2, 1)}
    bills = [(k, f"N{k}", None, None, 1.0, 0.0, 1.0, "Cash", None, when, None) for k, when in sold.items()]
    items = [(k, k, 1, 1 if k == 7 else 4, 1, 1.0, 1.0) for k in sold]
    frames = [spark.createDataFrame(rows, ALL_SCHEMAS[name]) for name, rows in
              [("bill_items", items), ("bills", bills), ("medicine_batches", batches), ("stock_movements", moves)]]
    got = {r.bill_item_id: (r.passed_batch_id, r.passed_stock) for r in ledger.fefo_breaches(*frames).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (3, 7), 4: (2, 4), 5: (3, 7)}
