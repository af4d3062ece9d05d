"""Hand-worked cases on the small seed shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixture_tables import AS_OF, orders, seed
from shelfwise.operators import alerts, orders as O, sales, stock
from shelfwise.plans import admission, posting, requests
from shelfwise.sources.tables import ALL_SCHEMAS


def _day(days):
    return AS_OF + dt.timedelta(days=days)


def test_stock_and_low_stock_on_seed(spark):
    t = seed(spark)
    got = {r.medicine_id: r.total_stock for r in stock.stock_on_hand(t.medicines, t.medicine_batches, AS_OF).collect()}
    assert got == {1: 73, 2: 40, 3: 9, 4: 200, 5: 14}
    assert stock.low_stock(t.medicines, t.medicine_batches, AS_OF).count() == 0


def test_expiring_batches_and_labels(spark):
    t = seed(spark)
    rows = alerts.expiring_batches(t.medicine_batches, t.medicines, AS_OF).orderBy("expiry_date").collect()
    assert [(r.batch_id, r.days_left) for r in rows] == [(5, 1), (3, 21), (1, 23), (7, 90)]
    today = alerts.all_expiry_alerts(t.medicine_batches, t.medicines, _day(1)).where("batch_id = 5").collect()
    assert today[0].label == "Expires Today" and today[0].severity == "red"


def test_expiry_day_boundaries(spark):
    t = seed(spark)
    after = _day(2)
    assert alerts.expired_batches(t.medicine_batches, t.medicines, after).where("batch_id = 5").count() == 1
    low = stock.low_stock(t.medicines, t.medicine_batches, after).collect()
    assert [(r.medicine_id, r.total_stock) for r in low] == [(3, 0)]
    soh = stock.stock_on_hand(t.medicines, t.medicine_batches, after).where("medicine_id = 3").collect()[0]
    assert soh.nearest_expiry is None
    in_90 = alerts.expiring_batches(t.medicine_batches, t.medicines, AS_OF).where("batch_id = 7")
    out_91 = alerts.expiring_batches(t.medicine_batches, t.medicines, _day(-1)).where("batch_id = 7")
    assert in_90.count() == 1 and out_91.count() == 0


def _post(spark, t, specs):
    run = posting.post(spark, t, orders(spark, specs), AS_OF)
    return run, {r.order_id: r for r in run.outcomes.collect()}


def test_fefo_posting_draws_earliest_expiry_first(spark):
    t = seed(spark)
    run, out = _post(spark, t, [(1, 0, [(1, 40, None)], 50.0, 1)])
    assert out[1].status == "accepted"
    assert (out[1].subtotal, out[1].discount, out[1].total_amount) == (Decimal("489.00"), Decimal("50.00"), Decimal("439.00"))
    lines = sorted((r.batch_id, r.quantity) for r in run.bill_items.collect())
    assert lines == [(3, 18), (4, 22)]
    bal = {r.batch_id: r.quantity_available for r in run.batches.collect()}
    assert bal[3] == 0 and bal[4] == 8
    moves = run.movements.collect()
    assert sorted(m.quantity_change for m in moves) == [-22, -18]
    assert {m.notes for m in moves} == {"Billing deduction"}


def test_discount_is_clamped(spark):
    t = seed(spark)
    _, big = _post(spark, t, [(1, 0, [(1, 40, None)], 5000.0, 1)])
    assert big[1].total_amount == Decimal("0.00")
    _, neg = _post(spark, t, [(1, 0, [(1, 40, None)], -5.0, 1)])
    assert neg[1].total_amount == Decimal("489.00")


def test_admission_cases(spark):
    t = seed(spark)
    decide = lambda specs: {r.order_id: (r.status, r.reason) for r in admission.admit_orders(
        spark, orders(spark, specs), t.medicines, t.medicine_batches, t.staff, AS_OF).collect()}
    assert decide([(1, 0, [(1, 26, 2)], 0.0, 1)])[1] == ("rejected", "insufficient_stock")
    seq = decide([(1, 0, [(5, 12, None)], 0.0, 1), (2, 1, [(5, 5, None)], 0.0, 1),
                  (3, 2, [(5, 2, None)], 0.0, 1)])
    assert [seq[i][0] for i in (1, 2, 3)] == ["accepted", "rejected", "accepted"]
    both = decide([(1, 0, [(1, 10, None), (5, 15, None)], 0.0, 1)])
    assert both[1] == ("rejected", "insufficient_stock")
    reasons = decide([(1, 0, [], 0.0, 1), (2, 1, [(1, 0, None)], 0.0, 1), (3, 2, [(99, 1, None)], 0.0, 1),
                      (4, 3, [(1, 1, None)], 0.0, 77), (5, 4, [(None, 1, None)], 0.0, 77),
                      (6, 5, [(1, 1, None), (None, 1, 3)], 0.0, 1)])
    assert reasons == {1: ("rejected", "empty_cart"), 2: ("rejected", "invalid_quantity"),
                       3: ("rejected", "medicine_unavailable"), 4: ("rejected", "unknown_user"),
                       5: ("rejected", "medicine_unavailable"), 6: ("rejected", "medicine_unavailable")}


def test_lines_of_one_order_consume_cumulatively(spark):
    t = seed(spark)
    run, out = _post(spark, t, [(1, 0, [(1, 20, None), (1, 20, None)], 0.0, 1)])
    assert out[1].status == "accepted"
    lines = sorted((r.bill_item_id, r.batch_id, r.quantity) for r in run.bill_items.collect())
    assert [(b, q) for _, b, q in lines] == [(3, 18), (4, 2), (4, 20)]


def test_selling_down_to_reorder_level_flags_low_stock(spark):
    t = seed(spark)
    run, _ = _post(spark, t, [(1, 0, [(5, 8, None)], 0.0, 1)])
    low = stock.low_stock(t.medicines, run.batches, AS_OF).collect()
    assert [(r.medicine_id, r.total_stock) for r in low] == [(5, 6)]


def test_quote_reports_cost_average_and_shortfall(spark):
    t = seed(spark)
    q = O.quote_lines(orders(spark, [(1, 0, [(1, 200, None)], 0.0, 1)]), t.medicine_batches, AS_OF).collect()[0]
    assert (q.cost, q.avg_price, q.shortfall) == (Decimal("860.00"), Decimal("4.30"), 127)


def test_no_bills_gives_zero_reports(spark):
    t = seed(spark)
    s = sales.sales_summary(t.bills, AS_OF).collect()[0]
    assert (s.total_sales, s.total_bills, s.avg_bill) == (Decimal("0.00"), 0, Decimal("0.00"))
    assert sales.hourly_sales(spark, t.bills, AS_OF).where("bills = 0").count() == 24
    assert sales.weekly_sales(spark, t.bills, AS_OF).where("bills = 0").count() == 7
    assert sales.monthly_sales(spark, t.bills, AS_OF).where("bills = 0").count() == 30


def test_batch_edit_twice_logs_one_adjustment(spark):
    t = seed(spark)
    at = dt.datetime(2026, 3, 10, 12, 0)
    reqs = spark.createDataFrame(
        [(1, at, 1, 2, "2025-11-03", "2026-04-02", 33, 2.5, None, 1),
         (2, at, 1, 2, "2025-11-03", "2026-04-02", 33, 2.5, None, 1)], ALL_SCHEMAS["batch_requests"])
    tables, out = requests.apply_batch_requests(t, reqs)
    assert sorted((r.request_seq, r.quantity_change) for r in out.collect()) == [(1, -7), (2, 0)]
    assert [r.quantity_change for r in tables["new_movements"].collect()] == [-7]


def test_delete_medicine_with_and_without_history(spark):
    t = seed(spark)
    run, _ = _post(spark, t, [(1, 0, [(1, 5, None)], 0.0, 1)])
    t2 = posting.with_run(t, {"bills": run.bills, "bill_items": run.bill_items,
                              "stock_movements": run.movements, "medicine_batches": run.batches})
    at = dt.datetime(2026, 3, 10, 12, 0)
    reqs = spark.createDataFrame([(1, at, "delete", 1, None, None, None, None, None, None),
                                  (2, at, "delete", 2, None, None, None, None, None, None)],
                                 ALL_SCHEMAS["medicine_requests"])
    tables, out = requests.apply_medicine_requests(t2, reqs)
    assert {r.medicine_id: r.status for r in out.collect()} == {1: "deactivated", 2: "deleted"}
    meds = {r.medicine_id: r.is_active for r in tables["medicines"].collect()}
    assert meds[1] == 0 and 2 not in meds
    assert tables["medicine_batches"].where("batch_id = 1").count() == 0
    assert tables["stock_movements"].where("medicine_id = 2").count() == 0


def test_staff_deletes_guard_history_and_last_admin(spark):
    staff = [(1, "Mira Okoye", "mira", "admin", 1, dt.datetime(2024, 1, 1)),
             (2, "Jon Petrov", "jon", "desk", 1, dt.datetime(2024, 1, 1)),
             (3, "Lea Brandt", "lea", "admin", 0, dt.datetime(2024, 1, 1))]
    t = seed(spark, staff=staff)
    at = dt.datetime(2026, 3, 10, 12, 0)
    reqs = spark.createDataFrame([(1, at, "delete", 3, None, None, None),
                                  (2, at, "delete", 2, None, None, None),
                                  (3, at, "delete", 1, None, None, None),
                                  (4, at, "add", None, "Noor", "mira", "desk"),
                                  (5, at, "add", None, "Noor", "noor", "Admin")],
                                 ALL_SCHEMAS["staff_requests"])
    _, out = requests.apply_staff_requests(t, reqs)
    got = {r.request_seq: r.status for r in out.collect()}
    assert got == {1: "last_admin", 2: "deleted", 3: "last_admin", 4: "duplicate_username",
                   5: "invalid_role"}


def test_quotes_beyond_any_supply_and_without_a_medicine(spark):
    t = seed(spark)
    df = orders(spark, [(1, 0, [(1, 10 ** 12, None), (None, 2, 999), (None, 3, None), (1, 4, 2)], 0.0, 1)])
    got = {r.line_no: (r.cost, r.shortfall) for r in O.quote_lines(df, t.medicine_batches, AS_OF).collect()}
    first = min(got)
    assert [got[first + k] for k in range(4)] == [
        (Decimal("860.00"), 10 ** 12 - 73), (None, None), (Decimal("0.00"), 3), (Decimal("44.00"), 0)]
    total = O.cart_totals(df, t.medicine_batches, AS_OF).collect()[0]
    assert (total.quoted_subtotal, total.preview_total) == (Decimal("904.00"), Decimal("904.00"))


def test_catalogue_additions_edits_and_toggles(spark):
    """An addition without a reorder level gets the default of 10."""
    t = seed(spark)
    at = dt.datetime(2026, 3, 10, 12, 0)
    reqs = spark.createDataFrame(
        [(1, at, "add", None, "Fenwil", "1 g", None, None, None, None),
         (2, at, "update", 1, "Velorin Plus", "100 ml", "Syrup", "North", 20, 1),
         (3, at, "toggle", 3, None, None, None, None, None, None),
         (4, at, "add", None, "  ", None, None, None, 5, None),
         (5, at, "add", None, "Gorlam", None, None, None, -1, None)], ALL_SCHEMAS["medicine_requests"])
    tables, out = requests.apply_medicine_requests(t, reqs)
    assert [r.request_seq for r in out.where("status = 'applied'").orderBy("request_seq").collect()] == [1, 2, 3]
    meds = {r.medicine_id: r for r in tables["medicines"].collect()}
    assert (meds[6].name, meds[6].reorder_level) == ("Fenwil", 10) and 7 not in meds
    assert (meds[1].name, meds[1].reorder_level) == ("Velorin Plus", 20)
    assert meds[3].is_active == 0
