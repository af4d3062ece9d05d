"""Changes of a shop become visible together, last, and only once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

import request_model
import sequential_model as model
from fixture_tables import AS_OF, orders, seed
from helpers import spark_rows
from shelfwise import jobs
from shelfwise.operators import stock
from shelfwise.operators.sequence import assign_ids
from shelfwise.plans import posting
from shelfwise.sources import ALL_SCHEMAS, load, versions

DAY = dt.date(2026, 7, 1)


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _shop_dir() -> str:
    return tempfile.mkdtemp(prefix="shop-") + "/shop"


def _save_seed(t) -> str:
    """The seed shop as a plain folder of tables, with empty request feeds."""
    root = tempfile.mkdtemp(prefix="seed-")
    for name in ALL_SCHEMAS:
        if not name.endswith("_outcomes"):
            df = t.overrides.get(name)
            df = df if df is not None else t.spark.createDataFrame([], ALL_SCHEMAS[name])
            df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_backlog_equals_requests_applied_one_by_one(spark, small_root):
    t, shop = load(spark, small_root), _shop_dir()
    raw = {n: _rows(t[n]) for n in ("staff", "medicines", "medicine_batches", "order_requests", "staff_requests",
                                    "medicine_requests", "batch_requests")}
    used = {r[0] for r in t.bills.select("created_by").union(t.stock_movements.select("created_by")).distinct().collect()}
    billed = {r[0] for r in t.bill_items.select("medicine_id").distinct().collect()}
    staff, staff_out, _ = request_model.apply_staff(raw["staff"], raw["staff_requests"], used)
    meds, med_out, deleted = request_model.apply_medicines(raw["medicines"], raw["medicine_requests"], billed)
    last = max(b["batch_id"] for b in raw["medicine_batches"])
    left = [b for b in raw["medicine_batches"] if b["medicine_id"] not in deleted]
    batches, batch_out = request_model.apply_batches(left, raw["batch_requests"], meds, staff, last)
    want, _, balances = model.post(raw["order_requests"], [{"medicine_id": k, **m} for k, m in meds.items()],
                                   list(batches.values()), [{"user_id": u} for u in staff], DAY)

    levels = {r.medicine_id: r for r in jobs.process_backlog(spark, small_root, DAY, shop).collect()}
    new = load(spark, shop)
    assert sorted(map(tuple, new.staff_outcomes.collect())) == staff_out
    assert sorted(map(tuple, new.medicine_outcomes.collect())) == med_out
    assert sorted(map(tuple, new.batch_outcomes.collect())) == batch_out
    assert {r.order_id: (r.status, r.reason, r.total_amount) for r in new.order_outcomes.collect()} == {
        k: (v["status"], v["reason"], v["total_amount"]) for k, v in want.items()}
    assert {r.batch_id: r.quantity_available for r in new.medicine_batches.collect()} == balances
    assert {k: (r.name, r.is_active, r.reorder_level) for k, r in levels.items()} == {
        k: (m["name"], m["is_active"], m["reorder_level"]) for k, m in meds.items()}
    # Later jobs read the new tables, and a second run finds nothing left to do.
    assert {r.medicine_id for r in jobs.low_stock(spark, shop, DAY).collect()} == {k for k, r in levels.items() if r.is_low}
    again = jobs.process_backlog(spark, shop, DAY)
    assert spark_rows(again) == spark_rows(stock.stock_levels(new.medicines, new.medicine_batches, DAY))
    assert load(spark, shop).bills.count() == new.bills.count()


def test_daily_replay_goes_on_after_a_stop(spark, small_root, monkeypatch):
    whole, stopped = _shop_dir(), _shop_dir()
    want = spark_rows(jobs.post_orders_daily(spark, small_root, whole))
    real, days = posting.post_next_day, []

    def failing(spark, shop):
        if len(days) == 3:
            raise KeyboardInterrupt
        days.append(shop.notes["days"][0])
        return real(spark, shop)

    monkeypatch.setattr(posting, "post_next_day", failing)
    with pytest.raises(KeyboardInterrupt):
        jobs.post_orders_daily(spark, small_root, stopped)
    half = load(spark, stopped)
    shown = {r[0] for r in half.bills.join(load(spark, small_root).bills, "bill_id", "left_anti")
             .selectExpr("string(date(created_at))").distinct().collect()}
    assert shown <= set(days) and 0 < half.order_outcomes.count() < sum(want.values())
    monkeypatch.setattr(posting, "post_next_day", real)
    assert spark_rows(jobs.post_orders_daily(spark, small_root, stopped)) == want
    for name in ("bills", "bill_items", "stock_movements", "medicine_batches"):
        assert spark_rows(load(spark, stopped)[name]) == spark_rows(load(spark, whole)[name]), name


def test_ids_of_deleted_rows_are_not_given_out_again(spark):
    """The newest medicine and its batch are deleted, then others are added in a later run."""
    at, t, shop = dt.datetime(2026, 3, 10), seed(spark), _shop_dir()
    request = lambda seq, action, med, name: (seq, at, action, med, name, None, None, None, None, None)
    first = spark.createDataFrame([request(1, "delete", 5, None), request(2, "add", None, "Sorvane"),
                                   request(3, "delete", 6, None)], ALL_SCHEMAS["medicine_requests"])
    root = _save_seed(t.replace(medicine_requests=first))
    assert [tuple(r)[2:] for r in jobs.apply_medicine_requests(spark, root, shop).orderBy("request_seq").collect()] == [
        ("deleted", 5), ("applied", 6), ("deleted", 6)]
    version = versions.newest(spark, shop)
    receipt = spark.createDataFrame([(1, at, None, 1, "2026-03-01", "2027-03-01", 5, 1.0, None, 1)], ALL_SCHEMAS["batch_requests"])
    later = {"medicine_requests": spark.createDataFrame([request(4, "add", None, "Tamorel")], ALL_SCHEMAS["medicine_requests"]),
             "batch_requests": receipt}
    versions.publish(spark, versions.write(spark, version, later))
    assert [r.medicine_id for r in jobs.apply_medicine_requests(spark, shop).where("request_seq = 4").collect()] == [7]
    assert [r.batch_id for r in jobs.apply_batch_requests(spark, shop).collect()] == [8]


def test_unpublished_changes_stay_hidden_and_writers_do_not_overwrite_each_other(spark):
    t, shop = seed(spark), _shop_dir()
    base = versions.publish(spark, versions.open_shop(spark, _save_seed(t), shop))
    draft = versions.write(spark, base, {"staff": t.staff.limit(0)})
    assert load(spark, shop).staff.count() == 2
    versions.publish(spark, draft)
    assert load(spark, shop).staff.count() == 0
    with pytest.raises(versions.VersionTaken):
        versions.publish(spark, draft)


def test_tables_of_many_runs_are_written_as_one(spark, monkeypatch):
    monkeypatch.setattr(versions, "MOST_PARTS", 3)
    t, shop = seed(spark), _shop_dir()
    version = versions.open_shop(spark, _save_seed(t), shop)
    for _ in range(4):
        version = versions.write(spark, version, added={"staff": t.staff})
    assert len(version.parts["staff"]) <= 3 and version.tables(spark).staff.count() == 10


def test_sales_show_in_the_next_stock_report(spark):
    t = seed(spark)
    root = _save_seed(t.replace(order_requests=orders(spark, [(1, 0, [(5, 8, None)], 0.0, 1)])))
    shop = _shop_dir()
    assert [r.medicine_id for r in jobs.low_stock(spark, root, AS_OF).collect()] == []
    jobs.post_orders(spark, root, AS_OF, shop)
    assert [(r.medicine_id, r.total_stock) for r in jobs.low_stock(spark, shop, AS_OF).collect()] == [(5, 6)]


def test_numbers_follow_the_order_over_all_ranges(spark):
    df = spark.range(5000).selectExpr("id % 7 AS a", "5000 - id AS b").repartition(9)
    got = [(r.a, r.b, r.n) for r in assign_ids(df, ["a", "b"], 100, "n").collect()]
    assert got and [(a, b) for a, b, _ in sorted(got, key=lambda r: r[2])] == sorted((a, b) for a, b, _ in got)
    assert sorted(n for *_, n in got) == list(range(101, 5101))
