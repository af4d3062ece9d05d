"""Typed load with quarantine, backup round trip, and batch receipts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from fixture_tables import seed
from shelfwise.plans import requests
from shelfwise.sources.tables import ALL_SCHEMAS


def test_receipt_adds_batch_and_stock_added_movement(spark):
    t = seed(spark)
    at = dt.datetime(2026, 6, 19, 12, 0)
    reqs = spark.createDataFrame(
        [(1, at, None, 3, "2026-06-19", "2027-06-30", 0, 9.5, None, None),
         (2, at, None, 99, "2026-06-19", "2027-06-30", 5, 9.5, None, None),
         (3, at, None, 3, "2026-06-19", "2027-13-01", 5, 9.5, None, None)], ALL_SCHEMAS["batch_requests"])
    tables, out = requests.apply_batch_requests(t, reqs)
    got = {r.request_seq: (r.status, r.reason, r.batch_id, r.quantity_change) for r in out.collect()}
    assert got == {1: ("applied", None, 8, 0), 2: ("rejected", "unknown_medicine", None, None),
                   3: ("rejected", "invalid_date", None, None)}
    new = tables["medicine_batches"].where("batch_id = 8").collect()[0]
    assert new.batch_no == "2026-06-19_Quillam_2027-06-30" and new.supplier == ""
    moves = tables["new_movements"].collect()
    assert [(m.movement_type, m.quantity_change, m.created_by) for m in moves] == [("stock_added", 0, 1)]
