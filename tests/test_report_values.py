"""Hand-worked figures of the sales report, the dashboard and the bill history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixture_tables import AS_OF, seed
from shelfwise.operators import sales
from shelfwise.sources.tables import ALL_SCHEMAS


@pytest.fixture(scope="module")
def shop(spark):
    """The seed shop with four made-up bills; the last one is a second too old for the report."""
    at = dt.datetime.fromisoformat
    bills = [
        (1, "B-1", "Ann Example", "ann@example.invalid", 30.0, 5.0, 25.0, "Card", 1, at("2026-03-10 09:15:00"), "555"),
        (2, "B-2", None, None, 11.0, None, 11.0, None, 99, at("2026-03-04 23:59:59"), None),
        (3, "B-3", "Bo Example", None, 4.0, 0.0, 4.0, "Cash", 2, at("2026-02-08 00:00:00"), None),
        (4, "B-4", "Bo Example", None, 100.0, 0.0, 100.0, "Cash", 2, at("2026-02-07 23:59:59"), None)]
    items = [(2, 1, 4, 6, 5, 1.0, 5.0), (1, 1, 1, 3, 2, 12.5, 25.0), (3, 2, 1, 2, 1, 11.0, 11.0),
             (4, 3, 4, 6, 5, 0.8, 4.0), (5, 4, 2, 1, 40, 2.5, 100.0), (6, 2, 98, 98, 7, 0.0, 0.0)]
    t = seed(spark)
    return t, spark.createDataFrame(bills, ALL_SCHEMAS["bills"]), spark.createDataFrame(items, ALL_SCHEMAS["bill_items"])


def test_sales_report_figures(spark, shop):
    t, bills, items = shop
    report = sales.sales_report(spark, bills, items, t.medicines, AS_OF).collect()[0]
    assert tuple(report.summary) == (Decimal("40.00"), 3, Decimal("13.33"))
    assert [r.label for r in report.today] == [f"{h:02d}:00" for h in range(24)]
    assert [tuple(r) for r in report.today if r.bills] == [("09:00", Decimal("25.00"), 1)]
    sold = [("04 Mar", Decimal("11.00"), 1), ("10 Mar", Decimal("25.00"), 1)]
    assert len(report.week) == 7 and (report.week[0].label, report.week[-1].label) == ("04 Mar", "10 Mar")
    assert [tuple(r) for r in report.week if r.bills] == sold
    assert len(report.month) == 30 and report.month[0].label == "09 Feb"
    assert [tuple(r) for r in report.month if r.bills] == sold
    assert [tuple(r) for r in report.top] == [("Ostrane 10 ml", 10), ("Velorin 100 ml", 3)]


def test_sales_report_without_bills(spark, shop):
    t, bills, items = shop
    report = sales.sales_report(spark, bills.limit(0), items.limit(0), t.medicines, AS_OF).collect()[0]
    assert tuple(report.summary) == (0, 0, 0) and not report.top
    assert (len(report.today), len(report.week), len(report.month)) == (24, 7, 30)


def test_dashboard_figures(spark, shop):
    t, bills, items = shop
    row = sales.dashboard_kpis(spark, t.medicines, t.medicine_batches, bills, items, AS_OF).collect()[0]
    assert tuple(row) == (5, 0, 4, Decimal("40.00"), 13)
