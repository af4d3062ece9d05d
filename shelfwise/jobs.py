"""Ready-to-run jobs: each takes a session and the folder holding the shop's tables.

These are the entry points a scheduler calls. Each reads what it needs from ``root``
(one Parquet dataset per table), runs one operator and returns its result as a DataFrame.
Jobs that change the shop (posting orders, applying requests) publish a new version of it:
``root`` itself if it is a shop folder, else a new shop folder that starts from the tables
of ``root`` (``shop_dir``, or a fresh folder in the cluster's shared work root,
``spark.checkpoint.dir``). Every job reads the newest version of a shop folder, so a
committed sale shows in the next stock report. Backups and the nightly audit write to a
fresh folder.

Default parameters describe the current snapshot: the stored history runs up to
``HISTORY_END`` and reports are run for the day after, ``REPORT_DAY``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (alerts, audits, customers, exports, forecasts, history, invoices, ledger, orders,
                                 reports, sales, stock, tracing)
from shelfwise.plans import admission, backlog, posting, repair, requests
from shelfwise.session import new_run_dir, stage
from shelfwise.sources import load, loading, versions
from shelfwise.streaming import jobs as streams

HISTORY_END = dt.date(2026, 6, 30)
REPORT_DAY = dt.date(2026, 7, 1)
MEDICINE_SEARCH = "ol 5"
INVENTORY_TERM = "ZOLE"
BILL_SEARCH = "ar"
RECALLED_SUPPLIER = "Cedar Distributors"


# ---------------------------------------------------------------- stock and alerts

def stock_on_hand(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Sellable stock and nearest expiry for every medicine."""
    t = load(spark, root)
    return stock.stock_on_hand(t.medicines, t.medicine_batches, as_of)


def low_stock(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Active medicines at or below their reorder level: the reorder list."""
    t = load(spark, root)
    return stock.low_stock(t.medicines, t.medicine_batches, as_of)


def search_medicines(spark: SparkSession, root: str, as_of=REPORT_DAY, q: str = MEDICINE_SEARCH,
                     include_inactive: bool = False) -> DataFrame:
    """Catalogue search with stock."""
    t = load(spark, root)
    return stock.search_medicines(t.medicines, t.medicine_batches, as_of, q, include_inactive)


def inventory_view(spark: SparkSession, root: str, as_of=REPORT_DAY,
                   term: str = INVENTORY_TERM) -> DataFrame:
    """Inventory screen rows for a literal search term."""
    t = load(spark, root)
    return stock.inventory_view(t.medicines, t.medicine_batches, as_of, term)


def billable_medicines(spark: SparkSession, root: str, as_of=REPORT_DAY, q: str = "") -> DataFrame:
    """Medicines that can be put on a bill now."""
    t = load(spark, root)
    return stock.billable_medicines(t.medicines, t.medicine_batches, as_of, q)


def list_batches(spark: SparkSession, root: str, as_of=REPORT_DAY, medicine_ids=None,
                 active_only: bool = True) -> DataFrame:
    """Batches of the chosen medicines (all by default), sellable ones only by default."""
    t = load(spark, root)
    return stock.list_batches(t.medicine_batches, as_of, medicine_ids, active_only)


def expiring_batches(spark: SparkSession, root: str, as_of=REPORT_DAY, days: int = 90) -> DataFrame:
    """Non-empty batches expiring within ``days``."""
    t = load(spark, root)
    return alerts.expiring_batches(t.medicine_batches, t.medicines, as_of, days)


def expired_batches(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Non-empty batches already expired."""
    t = load(spark, root)
    return alerts.expired_batches(t.medicine_batches, t.medicines, as_of)


def all_expiry_alerts(spark: SparkSession, root: str, as_of=REPORT_DAY, days: int = 90) -> DataFrame:
    """Expiring and expired batches with urgency labels."""
    t = load(spark, root)
    return alerts.all_expiry_alerts(t.medicine_batches, t.medicines, as_of, days)


def batch_status(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Status colour of every batch."""
    t = load(spark, root)
    return alerts.batch_status(t.medicine_batches, as_of)


def pending_demand_shortfall(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Active medicines whose waiting demand exceeds sellable stock."""
    t = load(spark, root)
    return stock.pending_demand_shortfall(t.order_requests, t.medicines, t.medicine_batches, as_of)


def expiry_write_off(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Units and value lost to expiry per medicine and expiry month."""
    t = load(spark, root)
    return reports.expiry_write_off(t.medicine_batches, t.medicines, as_of)


def supplier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Batches, units received, sold and on hand per supplier."""
    t = load(spark, root)
    return reports.supplier_summary(t.medicine_batches, t.stock_movements, t.bill_items)


def month_end_stock(spark: SparkSession, root: str, last_month=HISTORY_END) -> DataFrame:
    """Units and value of every medicine at every month end."""
    t = load(spark, root)
    return ledger.month_end_stock(t.stock_movements, t.medicine_batches, last_month)


def stockout_periods(spark: SparkSession, root: str, as_of=HISTORY_END) -> DataFrame:
    """Every period in which a medicine had nothing sellable in stock."""
    t = load(spark, root)
    return ledger.stockout_periods(t.stock_movements, t.medicine_batches, as_of)


def fefo_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Bill lines sold from a batch while an earlier-expiring one was in stock."""
    t = load(spark, root)
    return ledger.fefo_breaches(t.bill_items, t.bills, t.medicine_batches, t.stock_movements)


def reorder_suggestions(spark: SparkSession, root: str, as_of=HISTORY_END, cover_days: int = 45) -> DataFrame:
    """How much of each low-stock medicine to order."""
    t = load(spark, root)
    return forecasts.reorder_suggestions(t.medicines, t.medicine_batches, t.bills, t.bill_items, as_of, cover_days)


def expiry_forecast(spark: SparkSession, root: str, as_of=HISTORY_END) -> DataFrame:
    """Units of each batch that will expire unsold at the recent rate of sales."""
    t = load(spark, root)
    return forecasts.expiry_forecast(t.medicine_batches, t.medicines, t.bills, t.bill_items, as_of)


def recall_batches(spark: SparkSession, root: str, supplier: str = RECALLED_SUPPLIER, start=dt.date(2025, 7, 1),
                   end=HISTORY_END, pull_dir: str | None = None) -> DataFrame:
    """Bills with units of a supplier's recalled batches; the batches to pull are written to ``pull_dir``."""
    t = load(spark, root)
    tracing.pull_list(t.medicine_batches, supplier, start, end).write.mode("errorifexists").parquet(
        pull_dir or new_run_dir(spark, "pull-list"))
    return tracing.recall_batches(t.medicine_batches, t.bill_items, t.bills, supplier, start, end)


def expired_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold after their batch had expired, and to whom."""
    t = load(spark, root)
    return tracing.expired_sales(t.bill_items, t.bills, t.medicine_batches)


# ---------------------------------------------------------------- customers

def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Bills, spend and last visit of every customer recognised across bills."""
    return customers.customer_history(load(spark, root).bills)


def forget_customers(spark: SparkSession, root: str, before=dt.date(2025, 7, 1), shop_dir: str | None = None) -> DataFrame:
    """Remove the contact details of customers who last came before a day; the bills that changed."""
    shop = _shop(spark, root, shop_dir)
    cleaned, changed = customers.forget_customers(shop.tables(spark).bills, before)
    changed = stage(changed, "changed-bills")
    versions.publish(spark, versions.write(spark, shop, {"bills": cleaned}))
    return changed


# ---------------------------------------------------------------- sales reports

def sales_summary(spark: SparkSession, root: str, as_of=REPORT_DAY, start=None, end=None) -> DataFrame:
    """Total sales, bill count and average bill in the report window."""
    return sales.sales_summary(load(spark, root).bills, as_of, start, end)


def hourly_sales(spark: SparkSession, root: str, as_of=HISTORY_END) -> DataFrame:
    """Sales per hour of one day."""
    return sales.hourly_sales(spark, load(spark, root).bills, as_of)


def daily_sales(spark: SparkSession, root: str, start=dt.date(2026, 6, 1), end=HISTORY_END) -> DataFrame:
    """Gap-filled daily sales over a date range."""
    return sales.daily_sales(spark, load(spark, root).bills, start, end)


def weekly_sales(spark: SparkSession, root: str, as_of=HISTORY_END) -> DataFrame:
    """The seven days of sales ending on ``as_of``."""
    return sales.weekly_sales(spark, load(spark, root).bills, as_of)


def monthly_sales(spark: SparkSession, root: str, as_of=HISTORY_END) -> DataFrame:
    """The thirty days of sales ending on ``as_of``."""
    return sales.monthly_sales(spark, load(spark, root).bills, as_of)


def top_medicines(spark: SparkSession, root: str, as_of=REPORT_DAY, k: int = 5,
                  start=None, end=None) -> DataFrame:
    """Best sellers by units in the report window."""
    t = load(spark, root)
    return sales.top_medicines(t.bill_items, t.bills, t.medicines, as_of, k, start, end)


def items_sold(spark: SparkSession, root: str, as_of=REPORT_DAY, k: int = 5) -> DataFrame:
    """Units sold by the top sellers."""
    t = load(spark, root)
    return sales.items_sold(t.bill_items, t.bills, t.medicines, as_of, k)


def dashboard_kpis(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """One row of dashboard figures."""
    t = load(spark, root)
    return sales.dashboard_kpis(spark, t.medicines, t.medicine_batches, t.bills, t.bill_items, as_of)


def sales_report(spark: SparkSession, root: str, as_of=HISTORY_END) -> DataFrame:
    """The whole sales report for a day as one nested row."""
    t = load(spark, root)
    return sales.sales_report(spark, t.bills, t.bill_items, t.medicines, as_of)


# ---------------------------------------------------------------- history and staff

def search_bills(spark: SparkSession, root: str, q: str = BILL_SEARCH) -> DataFrame:
    """Bills matching a search pattern."""
    return history.search_bills(load(spark, root).bills, q)


def bill_history(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    """Bill history with display defaults and nested lines."""
    t = load(spark, root)
    return history.bill_history(t.bills, t.bill_items, t.staff, t.medicines, t.medicine_batches, q)


def movement_history(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The stock ledger with names."""
    t = load(spark, root)
    return history.movement_history(t.stock_movements, t.medicines, t.medicine_batches, t.staff,
                                    start, end)


def recent_movements(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """The newest ledger rows with names."""
    t = load(spark, root)
    return history.recent_movements(t.stock_movements, t.medicines, t.medicine_batches, t.staff, n)


def list_users(spark: SparkSession, root: str) -> DataFrame:
    """All staff without passwords."""
    return history.list_users(load(spark, root).staff)


# ---------------------------------------------------------------- invoices

def bill_detail(spark: SparkSession, root: str, bill_ids: list[int] | None = None) -> DataFrame:
    """Bills with their lines: all of them, or those named."""
    t = load(spark, root)
    return invoices.bill_detail(t.bills, t.bill_items, t.medicines, t.medicine_batches, t.staff, bill_ids)


def invoice_text(spark: SparkSession, root: str, bill_ids: list[int] | None = None) -> DataFrame:
    """Plain-text invoice for every bill, or for those named."""
    return invoices.invoice_text(bill_detail(spark, root, bill_ids))


def invoice_html(spark: SparkSession, root: str, bill_ids: list[int] | None = None) -> DataFrame:
    """Screen and print HTML invoices for every bill, or for those named."""
    return invoices.invoice_documents(bill_detail(spark, root, bill_ids))


def invoice_outbox(spark: SparkSession, root: str, recipients: DataFrame | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Outgoing invoice messages, written as one dataset with one message per bill."""
    out = invoices.invoice_outbox(bill_detail(spark, root), recipients)
    path = out_dir or new_run_dir(spark, "invoice_outbox")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- exports and backup

def export_medicines(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    t = load(spark, root)
    return exports.export_medicines(t.medicines, t.medicine_batches, as_of)


def export_batches(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return exports.export_batches(t.medicine_batches, t.medicines)


def export_bills(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return exports.export_bills(t.bills, t.staff)


def export_bill_items(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return exports.export_bill_items(t.bill_items, t.bills, t.medicines, t.medicine_batches)


def export_movements(spark: SparkSession, root: str, limit: int = 500) -> DataFrame:
    t = load(spark, root)
    return exports.export_movements(t.stock_movements, t.medicines, t.medicine_batches, t.staff, limit)


def export_users(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_users(load(spark, root).staff)


def backup_exports(spark: SparkSession, root: str, as_of=REPORT_DAY,
                   run_time: dt.datetime | None = None, fmt: str = "parquet",
                   out_root: str | None = None) -> DataFrame:
    """Dated copy of the six tables and the six export sheets, with row counts."""
    run_time = run_time or dt.datetime.combine(as_of, dt.time(0, 0, 0))
    out_root = out_root or new_run_dir(spark, "backup")
    return exports.backup_exports(spark, load(spark, root), out_root, as_of, run_time, fmt)


# ---------------------------------------------------------------- audits

def audit_required(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_required(spark, audits.read_raw(spark, root))


def audit_domains(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return audits.audit_domains(t.staff, t.medicines)


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_unique(load(spark, root))


def audit_ledger(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    t = load(spark, root)
    return audits.audit_ledger(t.medicine_batches, t.stock_movements, strict)


def audit_bill_totals(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return audits.audit_bill_totals(t.bills, t.bill_items)


def audit_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_line_totals(load(spark, root).bill_items)


def audit_stock_rollup(spark: SparkSession, root: str, as_of=REPORT_DAY,
                       stock: DataFrame | None = None) -> DataFrame:
    """Check a published stock table (by default, the one stock_on_hand publishes)."""
    t = load(spark, root)
    published = stock_on_hand(spark, root, as_of) if stock is None else stock
    return audits.audit_stock_rollup(t.medicines, t.medicine_batches, published, as_of)


def audit_orphans(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_orphans(load(spark, root))


def audit_number_formats(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return audits.audit_number_formats(t.medicine_batches, t.medicines, t.bills)


def audit_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_non_negative(load(spark, root))


def audit_discounts(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_discounts(load(spark, root).bills)


def audit_batch_dates(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_batch_dates(load(spark, root).medicine_batches)


def audit_sale_movements(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return audits.audit_sale_movements(t.bill_items, t.stock_movements)


def audit_receipt_movements(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return audits.audit_receipt_movements(t.medicine_batches, t.stock_movements)


def nightly_audit(spark: SparkSession, root: str, as_of=REPORT_DAY,
                  out_root: str | None = None) -> DataFrame:
    """Every audit in one violations table, written under ``run_date=<as_of>``."""
    t, raw, published = load(spark, root), audits.read_raw(spark, root), None
    if raw["medicines"] is not None and raw["medicine_batches"] is not None:
        published = stock.stock_on_hand(t.medicines, t.medicine_batches, as_of)
    found = audits.all_audits(spark, t, raw, as_of, published)
    path = f"{out_root or new_run_dir(spark, 'violations')}/run_date={as_of}"
    found.write.mode("errorifexists").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


# ---------------------------------------------------------------- sale requests

def validate_order_requests(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Checked sale requests with defaults; invalid ones go to a quarantine, whole and with their reasons."""
    received = load(spark, root).order_requests
    checked = orders.validate_order_requests(received)
    invalid = received.dropDuplicates(["order_id"]).join(checked.where("NOT is_valid").select("order_id", "reasons"), "order_id")
    invalid.write.mode("errorifexists").parquet(quarantine_dir or new_run_dir(spark, "order-quarantine"))
    return checked


def quote_lines(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Price of every requested line against current stock."""
    t = load(spark, root)
    return orders.quote_lines(t.order_requests, t.medicine_batches, as_of)


def cart_totals(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Preview total of every requested order."""
    t = load(spark, root)
    return orders.cart_totals(t.order_requests, t.medicine_batches, as_of)


def allocate_fefo(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """First-expiry-first-out draws of unpinned lines."""
    t = load(spark, root)
    return orders.allocate_fefo(t.order_requests, t.medicine_batches, as_of)


def allocate_pinned(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Draws of lines that name a batch."""
    t = load(spark, root)
    return orders.allocate_pinned(t.order_requests, t.medicine_batches, as_of)


def admit_orders(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Which sale requests would be accepted, without writing."""
    t = load(spark, root)
    return admission.admit_orders(spark, t.order_requests, t.medicines, t.medicine_batches,
                                  t.staff, as_of)


def _shop(spark: SparkSession, root: str, shop_dir: str | None) -> versions.Version:
    """The shop version that a job changes: of ``shop_dir``, of ``root``, or of a new shop."""
    if not shop_dir:
        shop_dir = root if versions.newest(spark, root) else new_run_dir(spark, "shop")
    return versions.open_shop(spark, root, shop_dir)


def post_orders(spark: SparkSession, root: str, as_of=REPORT_DAY, shop_dir: str | None = None) -> DataFrame:
    """Post all waiting sale requests as one run and return the outcome of every order."""
    after = posting.post_pending(spark, _shop(spark, root, shop_dir), as_of)
    return versions.publish(spark, after).tables(spark).order_outcomes


def post_orders_daily(spark: SparkSession, root: str, shop_dir: str | None = None) -> DataFrame:
    """Post sale requests day by day, each judged on the UTC date it was placed.

    Every day is published before the next one. A run that was stopped goes on, in the same
    shop folder, with the first day that is still open.
    """
    shop = _shop(spark, root, shop_dir)
    if not shop.notes.get("days"):
        shop = posting.plan_days(spark, shop)
    while shop.notes["days"]:
        shop = posting.post_next_day(spark, shop)
    return shop.tables(spark).order_outcomes


def process_backlog(spark: SparkSession, root: str, as_of=REPORT_DAY, shop_dir: str | None = None) -> DataFrame:
    """Apply all waiting staff, catalogue, batch and sale requests at once; the stock afterwards."""
    t = versions.publish(spark, backlog.work_off(spark, _shop(spark, root, shop_dir), as_of)).tables(spark)
    return stock.stock_levels(t.medicines, t.medicine_batches, as_of)


def repair_ledger(spark: SparkSession, root: str, as_of=REPORT_DAY, shop_dir: str | None = None) -> DataFrame:
    """Add the movements that the ledger lacks; what was added per batch."""
    after, added = repair.repair_ledger(spark, _shop(spark, root, shop_dir), as_of)
    versions.publish(spark, after)
    return added


# ---------------------------------------------------------------- change requests

def validate_batch_requests(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Checked batch requests; invalid ones go to a quarantine, whole and with their reasons."""
    received = load(spark, root).batch_requests
    checked = requests.validate_batch_requests(received)
    invalid = received.join(checked.where("NOT is_valid").select("request_seq", "reasons"), "request_seq")
    invalid.write.mode("errorifexists").parquet(quarantine_dir or new_run_dir(spark, "batch-quarantine"))
    return checked


def apply_batch_requests(spark: SparkSession, root: str, shop_dir: str | None = None) -> DataFrame:
    """Apply receipts and batch edits; return the outcome of every request."""
    after = backlog.apply_batches(spark, _shop(spark, root, shop_dir))
    return versions.publish(spark, after).tables(spark).batch_outcomes


def apply_medicine_requests(spark: SparkSession, root: str, shop_dir: str | None = None) -> DataFrame:
    """Apply catalogue changes; return the outcome of every request."""
    after = backlog.apply_medicines(spark, _shop(spark, root, shop_dir))
    return versions.publish(spark, after).tables(spark).medicine_outcomes


def apply_staff_requests(spark: SparkSession, root: str, shop_dir: str | None = None) -> DataFrame:
    """Apply staff changes; return the outcome of every request."""
    after = backlog.apply_staff(spark, _shop(spark, root, shop_dir))
    return versions.publish(spark, after).tables(spark).staff_outcomes


# ---------------------------------------------------------------- loading

def load_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed copies of the six stored tables plus a quarantine; row counts per table."""
    return loading.load_tables(spark, root, out_dir or new_run_dir(spark, "typed-load"))


# ---------------------------------------------------------------- streams

def stream_stock(spark: SparkSession, root: str, out_dir: str | None = None,
                 checkpoint_dir: str | None = None) -> DataFrame:
    """Drain the ledger stream and return the live balance of every batch."""
    out_dir = out_dir or new_run_dir(spark, "stream-stock")
    checkpoint_dir = checkpoint_dir or f"{out_dir}-checkpoint"
    streams.drain(streams.start_stream_stock(spark, root, out_dir, checkpoint_dir))
    return streams.published_stock(spark, checkpoint_dir)


def stream_sales(spark: SparkSession, root: str, grain: str = "hour", lateness: str = "1 hour",
                 out_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Drain the bills stream and return the windowed sales totals."""
    out_dir = out_dir or new_run_dir(spark, "stream-sales")
    checkpoint_dir = checkpoint_dir or f"{out_dir}-checkpoint"
    streams.drain(streams.start_stream_sales(spark, root, out_dir, checkpoint_dir, grain, lateness))
    return streams.published_sales(spark, out_dir, checkpoint_dir)


def stream_post_orders(spark: SparkSession, root: str, shop_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Drain the order stream, posting each new order once; return all outcomes."""
    shop_dir = shop_dir or new_run_dir(spark, "stream-orders")
    streams.drain(streams.start_stream_post_orders(spark, root, shop_dir, checkpoint_dir or f"{shop_dir}-checkpoint"))
    return streams.posted_outcomes(spark, shop_dir)
