"""Customers, forecasts, recalls and past stock against plain loops and reference SQL."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from helpers import assert_same_rows, spark_rows
from sequential_model import cents, iso_date
from shelfwise import jobs
from shelfwise.operators import forecasts, ledger, tracing
from shelfwise.sources import ALL_SCHEMAS, load

LAST = jobs.HISTORY_END
SIZES = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=SIZES)
def root(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.mark.parametrize("name, sql", [
    ("reorder_suggestions", forecasts.REORDER_SUGGESTIONS_SQL.format(as_of=LAST, cover=45)),
    ("recall_batches", tracing.RECALL_BATCHES_SQL.format(supplier=jobs.RECALLED_SUPPLIER, start="2025-07-01", end=LAST)),
    ("expired_sales", tracing.EXPIRED_SALES_SQL),
    ("fefo_breaches", ledger.FEFO_BREACHES_SQL),
    ("month_end_stock", ledger.MONTH_END_STOCK_SQL.format(last_month="2026-06-01"))])
def test_report_matches_reference_sql(spark, root, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql)


def _customers(bills):
    """Groups of bills by shared email or phone, merged one bill at a time."""
    label, groups = {}, {}
    for b in bills:
        email = (b["customer_email"] or "").strip(" ").lower()
        phone = "".join(c for c in b["customer_phone"] or "" if c in "0123456789")[-10:]
        keys = [k for k in (email and "e" + email, phone and "p" + phone) if k]
        keys = keys or ["n" + ((b["customer_name"] or "").strip(" ").lower() or "walk-in customer")]
        old = {label[k] for k in keys if k in label}
        target = min(old, default=b["bill_id"])
        groups.setdefault(target, []).append(b)
        for other in old - {target}:
            groups[target] += groups.pop(other)
            for k, v in label.items():
                label[k] = target if v == other else v
        label |= dict.fromkeys(keys, target)
    return list(groups.values())


def _summary(group):
    last = lambda c, given: next((b[c] for b in sorted(group, key=lambda b: (b["created_at"], b["bill_id"]), reverse=True)
                                  if given(b[c] or "")), None)
    text, digits = (lambda v: v.strip(" ")), (lambda v: any(c in "0123456789" for c in v))
    return (min(b["bill_id"] for b in group), last("customer_name", text), last("customer_email", text), last("customer_phone", digits),
            len(group), sum(cents(b["total_amount"]) for b in group), max(b["created_at"] for b in group))


def test_customers_are_recognised_across_bills(spark, root):
    groups = _customers(_rows(load(spark, root).bills))
    assert sorted(map(tuple, jobs.customer_history(spark, root).collect())) == sorted(map(_summary, groups))


def test_bills_that_share_no_single_value_belong_to_one_customer(spark):
    """Made-up bills linked in a chain of emails and phones, and two that only share a name."""
    at = dt.datetime(2026, 1, 1)
    bill = lambda k, name, email, phone: (k, f"B{k}", name, email, 1.0, 0.0, 1.005 * k, "Cash", 1, at + dt.timedelta(days=k), phone)
    bills = spark.createDataFrame([
        bill(1, "Ana", " ANA@x.test ", None), bill(2, " ", "ana@x.test", "+91 98765-43210"), bill(3, None, "b@x.test", "9876543210"),
        bill(4, "Bo", "B@x.test", ""), bill(5, "Ana", "", "n/a"), bill(6, "ana ", None, None), bill(7, None, None, None),
        bill(8, "walk-in customer", " ", None)], ALL_SCHEMAS["bills"])
    root = tempfile.mkdtemp(prefix="bills-")
    bills.write.parquet(f"{root}/bills.parquet")
    got = {r.first_bill_id: (r.customer_name, r.customer_email, r.customer_phone, r.bills) for r in jobs.customer_history(spark, root).collect()}
    assert got == {1: ("Bo", "B@x.test", "9876543210", 4), 5: ("ana ", None, None, 2), 7: ("walk-in customer", None, None, 2)}


def test_forgotten_customers_lose_their_details_only(spark, medium_root):
    shop, day, contacts = tempfile.mkdtemp(prefix="shop-") + "/shop", dt.date(2025, 7, 1), ("customer_name", "customer_email", "customer_phone")
    before = _rows(load(spark, medium_root).bills)
    gone = {b["bill_id"]: s for g in _customers(before) for s in [_summary(g)] if s[-1].date() < day for b in g}
    changed = sorted(map(tuple, jobs.forget_customers(spark, medium_root, day, shop).collect()))
    assert changed == sorted((b["bill_id"], gone[b["bill_id"]][0], gone[b["bill_id"]][-1]) for b in before
                             if b["bill_id"] in gone and any(b[c] is not None for c in contacts))
    after = {b["bill_id"]: b for b in _rows(load(spark, shop).bills)}
    assert after == {b["bill_id"]: b | (dict.fromkeys(contacts) if b["bill_id"] in gone else {}) for b in before}
    assert jobs.forget_customers(spark, shop, day).count() == 0


def test_forecast_equals_selling_batch_after_batch(spark, root):
    t = load(spark, root)
    recent = {b["bill_id"] for b in _rows(t.bills) if LAST - dt.timedelta(days=29) <= b["created_at"].date() <= LAST}
    units = Counter()
    for i in _rows(t.bill_items):
        units[i["medicine_id"]] += i["quantity"] if i["bill_id"] in recent else 0
    known, want, sold = {m["medicine_id"] for m in _rows(t.medicines)}, [], Counter()
    batches = [b | {"expiry": iso_date(b["expiry_date"])} for b in _rows(t.medicine_batches) if b["quantity_available"] > 0]
    batches = [b for b in batches if b["expiry"] and b["expiry"] >= LAST and b["medicine_id"] in known]
    for b in sorted(batches, key=lambda b: (b["expiry"], b["batch_id"])):
        m, days, q = b["medicine_id"], (b["expiry"] - LAST).days, b["quantity_available"]
        takes = min(q, max(0, units[m]) * days // 30 - sold[m])
        sold[m] += takes
        want.append((b["batch_id"], m, q, days, takes, q - takes, (q - takes) * cents(b["unit_price"])))
    assert sorted(map(tuple, jobs.expiry_forecast(spark, root).collect())) == sorted(want)


def test_stockouts_equal_a_day_by_day_count(spark, root):
    t = load(spark, root)
    batches = {b["batch_id"]: (b["medicine_id"], iso_date(b["expiry_date"])) for b in _rows(t.medicine_batches) if iso_date(b["expiry_date"])}
    changes, first = {}, {}
    for m in _rows(t.stock_movements):
        day = m["created_at"].date()
        if m["batch_id"] in batches and day <= LAST:
            changes.setdefault(m["batch_id"], Counter())[day] += m["quantity_change"]
            medicine = batches[m["batch_id"]][0]
            first[medicine] = min(day, first.get(medicine, day))
    served = {m: set() for m in first}
    for batch, by_day in changes.items():
        medicine, expiry = batches[batch]
        day, units = min(by_day), 0
        while day <= min(LAST, expiry):
            units += by_day[day]
            if units > 0:
                served[medicine].add(day)
            day += dt.timedelta(days=1)
    want = []
    for medicine, day in first.items():
        run = None
        while day <= LAST + dt.timedelta(days=1):
            out = day <= LAST and day not in served[medicine]
            if out and run is None:
                run = day
            if not out and run is not None:
                want.append((medicine, run, day - dt.timedelta(days=1), (day - run).days))
                run = None
            day += dt.timedelta(days=1)
    assert want and sorted(map(tuple, jobs.stockout_periods(spark, root).collect())) == sorted(want)


def test_one_bill_reads_only_its_rows(spark, medium_root):
    """The id reaches both scans; new bills lie in order of their ids."""
    one = jobs.bill_detail(spark, medium_root, [17])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert sum("PushedFilters" in line and "EqualTo(bill_id,17)" in line for line in plan.split("\n")) == 2
    assert [r.bill_id for r in one.collect()] == [17]
    assert spark_rows(one) == spark_rows(jobs.bill_detail(spark, medium_root).where("bill_id = 17"))
