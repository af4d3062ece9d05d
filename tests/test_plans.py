"""Physical plans of the main queries use no Cartesian product, nested-loop join or
row-at-a-time Python, and reports read only the columns they need."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from shelfwise import jobs, session
from shelfwise.plans import admission, requests
from shelfwise.sources import versions

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = ["stock_on_hand", "low_stock", "search_medicines", "all_expiry_alerts", "pending_demand_shortfall",
           "sales_summary", "sales_report", "dashboard_kpis", "top_medicines", "bill_history",
           "movement_history", "recent_movements", "invoice_text", "export_bill_items", "quote_lines",
           "cart_totals", "allocate_fefo", "allocate_pinned", "audit_orphans", "audit_unique",
           "expiry_write_off", "supplier_summary"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_pairwise_or_python_operators(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_report_window_reaches_the_scan(spark, small_root):
    plan = _plan(jobs.sales_summary(spark, small_root))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "created_at" in scan and "DataFilters" in scan
    assert "customer_name" not in scan


def test_catalogue_changes_sort_the_catalogue_a_few_times_at_most(spark, small_root):
    """Every sort in one plan holds memory of the task that writes the catalogue."""
    t = versions.load(spark, small_root)
    tables, _ = requests.apply_medicine_requests(t, t.medicine_requests)
    plan = _plan(tables["medicines"])
    assert plan.count("Sort [") + plan.count("BroadcastExchange") <= 6


def test_catalogue_requests_are_judged_with_few_sorts(spark, small_root, monkeypatch):
    """The joins share their key, so one task holds the memory of all their sorts."""
    plans = {}

    def stage(df, label):
        plans[label] = _plan(df)
        return session.stage(df, label)

    monkeypatch.setattr(requests, "stage", stage)
    t = versions.load(spark, small_root)
    requests.apply_medicine_requests(t, t.medicine_requests)
    plan = plans["medicine-requests"]
    assert plan.count("Sort [") + plan.count("BroadcastExchange") <= 10


def test_later_admission_rounds_take_up_undecided_orders_only(spark, medium_root, monkeypatch):
    rounds = []

    def stage(df, label):
        staged = session.stage(df, label)
        if label.startswith("admission-sums"):
            rounds.append(staged.where("NOT is_point").select("order_id").distinct().count())
        return staged

    monkeypatch.setattr(admission, "stage", stage)
    jobs.admit_orders(spark, medium_root)
    assert len(rounds) > 2 and all(later < earlier for earlier, later in zip(rounds, rounds[1:]))


def test_an_admission_round_shuffles_its_lines_a_few_times_at_most(spark, small_root, monkeypatch):
    """By order and by medicine; only the hours of busy medicines are shuffled apart from that."""
    plans = []

    def stage(df, label):
        if label.startswith("admission-sums-"):
            plans.append(_plan(df))
        return session.stage(df, label)

    monkeypatch.setattr(admission, "stage", stage)
    jobs.admit_orders(spark, small_root)
    assert plans and all(plan.count("Exchange hashpartitioning") <= 8 for plan in plans)


def test_orders_pass_through_no_broadcast(spark, small_root, monkeypatch):
    """Broadcasts go through the driver, so a list of orders is joined by a shuffle unless it is small."""
    plans = {}

    def stage(df, label):
        plans[label] = _plan(df)
        return session.stage(df, label)

    monkeypatch.setattr(session, "SMALL_TABLE", "1b", raising=False)
    monkeypatch.setattr(admission, "stage", stage)
    jobs.admit_orders(spark, small_root)
    assert "SortMergeJoin" in plans["admission-decisions"]
    assert "BroadcastExchange" not in plans["admission-decisions"]


def test_units_of_an_order_so_far_take_one_shuffle(spark):
    lines = spark.createDataFrame(
        [(1, 1, 7, 70, 0, 5, True, 2), (1, 2, 7, 71, 0, 3, True, 1), (1, 3, 7, 70, 0, 2, True, 2), (1, 4, 7, None, 4, 0, False, None)],
        "order_id long, line_no int, medicine_id long, batch_id long, fq long, pq long, pinned boolean, rank int")
    own = admission._own_sums(lines)
    assert [tuple(r) for r in own.orderBy("line_no").select("own_f", "own_p", "own_pb", "own_pk").collect()] == [
        (0, 5, 5, 5), (0, 8, 3, 3), (0, 10, 7, 10), (4, 10, None, None)]
    assert _plan(own).count("Exchange") == 1


def test_busy_medicines_are_admitted_like_any_other(spark, small_root, monkeypatch):
    t = versions.load(spark, small_root)
    decide = lambda: sorted(map(tuple, admission.admit(  # each order on its own day
        spark, t.order_requests, t.medicines, t.medicine_batches, t.staff).decisions.fillna("").collect()))
    want = decide()
    monkeypatch.setattr(admission, "BUSY_LINES", 2)
    assert decide() == want


def test_staged_tables_leave_no_shuffle_files(spark):
    def files():
        return set(Path(spark.sparkContext._temp_dir).parents[1].glob("blockmgr-*/*/shuffle_*"))

    before, end = files(), time.monotonic() + 10
    session.stage(spark.range(1000).repartition("id"), "numbers")
    while files() - before and time.monotonic() < end:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not files() - before
