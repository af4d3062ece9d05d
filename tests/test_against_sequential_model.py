"""Distributed admission, allocation and posting against the one-order-at-a-time model."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import sequential_model as model
from fixture_tables import AS_OF, orders, seed
from shelfwise.operators import orders as O
from shelfwise.plans import admission, posting
from shelfwise.sources import load

REPORT_DAY = dt.date(2026, 7, 1)


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def real(spark, small_root):
    t = load(spark, small_root)
    return t, {n: _rows(t[n]) for n in ("order_requests", "medicines", "medicine_batches", "staff")}


def test_allocation_matches_model(spark, real):
    t, raw = real
    fefo = sorted(tuple(r) for r in O.allocate_fefo(t.order_requests, t.medicine_batches, REPORT_DAY)
                  .select("order_id", "line_no", "medicine_id", "batch_id", "quantity").collect())
    pinned = sorted(tuple(r) for r in O.allocate_pinned(t.order_requests, t.medicine_batches, REPORT_DAY)
                    .select("order_id", "line_no", "medicine_id", "batch_id", "quantity").collect())
    assert fefo == sorted(model.allocate_fefo(raw["order_requests"], raw["medicine_batches"], REPORT_DAY))
    assert pinned == sorted(model.allocate_pinned(raw["order_requests"], raw["medicine_batches"], REPORT_DAY))


def test_posting_matches_model(spark, real):
    t, raw = real
    want, draws, balances = model.post(raw["order_requests"], raw["medicines"], raw["medicine_batches"],
                                       raw["staff"], REPORT_DAY)
    run = posting.post(spark, t, t.order_requests, REPORT_DAY)
    got = {r.order_id: r.asDict() for r in run.outcomes.collect()}
    assert got.keys() == want.keys()
    for oid, w in want.items():
        g = got[oid]
        assert (g["status"], g["reason"], g["subtotal"], g["discount"], g["total_amount"]) == (
            w["status"], w["reason"], w["subtotal"], w["discount"], w["total_amount"]), oid
    assert {r.batch_id: r.quantity_available for r in run.batches.collect()} == balances
    assert run.bill_items.count() == len(draws)
    bill_nos = [r.bill_no for r in run.bills.collect()]
    assert len(bill_nos) == len(set(bill_nos))


def _random_orders(rng: random.Random, n: int):
    """Made-up orders on the seed shop, contended, with pinned and duplicated lines."""
    specs = []
    for i in range(1, n + 1):
        lines = []
        for _ in range(rng.randint(1, 3)):
            med = rng.choice([1, 2, 3, 4, 5, 1, 2, 3, None])
            pin = rng.choice([None, None, 0, rng.randint(1, 7)])
            lines.append((med, rng.randint(1, 40), pin))
        specs.append((i, rng.randint(0, 50), lines, float(rng.randint(0, 30)), rng.choice([1, 2, None])))
    return specs


@pytest.mark.parametrize("seed_value", [7, 11])
def test_random_contended_orders_match_model(spark, seed_value):
    t = seed(spark)
    rng = random.Random(seed_value)
    df = orders(spark, _random_orders(rng, 40))
    want, _, balances = model.post(_rows(df), _rows(t.medicines), _rows(t.medicine_batches),
                                   _rows(t.staff), AS_OF)
    run = posting.post(spark, t, df, AS_OF)
    got = {r.order_id: (r.status, r.reason, r.total_amount) for r in run.outcomes.collect()}
    assert got == {k: (v["status"], v["reason"], v["total_amount"]) for k, v in want.items()}
    assert {r.batch_id: r.quantity_available for r in run.batches.collect()} == balances


@pytest.mark.parametrize("sequence", ["ordered_at", "received_at"])
def test_per_day_posting_matches_day_by_day_model(spark, real, sequence):
    """Each order judged on its own day in one pass equals replaying orders one by one."""
    t, raw = real
    want, draws, balances = model.post(raw["order_requests"], raw["medicines"], raw["medicine_batches"],
                                       raw["staff"], lambda o: o[sequence].date(),
                                       order_key=(sequence, "order_id"))
    run = posting.post(spark, t, t.order_requests, None, sequence=sequence)
    got = {r.order_id: (r.status, r.reason, r.total_amount) for r in run.outcomes.collect()}
    assert got == {k: (v["status"], v["reason"], v["total_amount"]) for k, v in want.items()}
    assert {r.batch_id: r.quantity_available for r in run.batches.collect()} == balances
    assert run.bill_items.count() == len(draws)


def test_expired_batches_stop_serving_on_later_days(spark):
    """Made-up orders across the expiry of batch 5 (medicine 3, expires 2026-03-11)."""
    t = seed(spark)
    specs = [(1, 0, [(3, 4, None)], 0.0, 1),            # 2026-03-10: 4 of 9 sold
             (2, 60 * 24, [(3, 4, None)], 0.0, 1),       # 2026-03-11: expiry day, still sellable
             (3, 60 * 48, [(3, 1, None)], 0.0, 1),       # 2026-03-12: expired, nothing left
             (4, 60 * 48, [(1, 40, None), (1, 20, 2)], 0.0, 1)]
    df = orders(spark, specs)
    want, _, balances = model.post(_rows(df), _rows(t.medicines), _rows(t.medicine_batches),
                                   _rows(t.staff), lambda o: o["ordered_at"].date())
    run = posting.post(spark, t, df, None)
    got = {r.order_id: (r.status, r.reason) for r in run.outcomes.collect()}
    assert got == {k: (v["status"], v["reason"]) for k, v in want.items()}
    assert got[3] == ("rejected", "insufficient_stock")
    assert {r.batch_id: r.quantity_available for r in run.batches.collect()} == balances
