"""Invoices for every bill: the detail row, plain text, HTML and the outgoing messages.

Each invoice is assembled per bill with array functions (``transform``, ``array_join``)
on the bill's nested lines, so a bill's text is built inside one row and bills are
processed in parallel like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import WALK_IN, blank_to_null, format_money, html_escape, money, or_default
from shelfwise.operators.history import bill_lines, nest_lines, staff_lookup

DETAIL_ITEM_FIELDS = ["bill_item_id", "medicine_id", "batch_id", "quantity", "unit_price",
                      "line_total", "name", "strength", "batch_no", "batch_expiry"]

SHOP_NAME = "Pharmacy"
SUBJECT_PREFIX = "Pharmacy Bill "


def bill_detail(bills: DataFrame, bill_items: DataFrame, medicines: DataFrame,
                batches: DataFrame, staff: DataFrame, bill_ids: list[int] | None = None) -> DataFrame:
    """Bill headers as stored, the creator's name, and lines with current names.

    ``bill_ids`` picks single bills. The ids reach both scans, where the statistics of files
    ordered by ``bill_id`` rule out most of the data.

    Lines whose medicine or batch no longer exists are left out of ``items``, as on a
    printed bill; a bill without printable lines gets an empty array.
    """
    if bill_ids is not None:
        bills, bill_items = (df.where(F.col("bill_id").isin(list(bill_ids))) for df in (bills, bill_items))
    lines = bill_lines(bill_items, medicines, batches, how="inner")
    nested = nest_lines(lines, DETAIL_ITEM_FIELDS).drop("item_count")
    return (bills.join(nested, "bill_id", "left")
            .join(staff_lookup(staff, F.col("name").alias("created_by_name"))
                  .withColumnRenamed("user_id", "created_by"), "created_by", "left")
            .withColumn("items", F.coalesce("items", F.array().cast(nested.schema["items"].dataType))))


def _amount(c):
    return money(c)


def invoice_text_column():
    """The plain-text invoice of a bill-detail row, one field per line."""
    phone = blank_to_null("customer_phone")
    head = F.array_compact(F.array(
        F.concat(F.lit("Bill No: "), F.col("bill_no")),
        F.concat(F.lit("Customer: "), or_default("customer_name", WALK_IN)),
        F.when(phone.isNotNull(), F.concat(F.lit("Phone: "), phone)),
        F.concat(F.lit("Date: "), F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")),
        F.concat(F.lit("Payment: "), F.coalesce("payment_method", F.lit(""))),
        F.lit(""),
        F.lit("Items:")))
    items = F.transform("items", lambda i: F.concat(
        F.lit("- "), i["name"], F.lit(" "), F.coalesce(i["strength"], F.lit("")),
        F.lit(" | Batch "), i["batch_no"],
        F.lit(" | Qty "), i["quantity"].cast("string"),
        F.lit(" | "), format_money(i["unit_price"]),
        F.lit(" | "), format_money(i["line_total"])))
    foot = F.array(
        F.lit(""),
        F.concat(F.lit("Subtotal: "), format_money(_amount("subtotal"))),
        F.concat(F.lit("Discount: "), format_money(_amount("discount"))),
        F.concat(F.lit("Total: "), format_money(_amount("total_amount"))),
        F.lit(""),
        F.lit("Thank you."))
    return F.array_join(F.concat(head, items, foot), "\n")


def invoice_text(details: DataFrame) -> DataFrame:
    """Per bill, the plain-text invoice."""
    return details.select("bill_id", invoice_text_column().alias("text"))


def _cell(c):
    return F.concat(F.lit("<td>"), c, F.lit("</td>"))


def invoice_html_column(hide_zero_discount: bool = False):
    """The HTML invoice of a bill-detail row, with every value escaped.

    With ``hide_zero_discount`` (the print layout) the discount row is left out when the
    discount is zero.
    """
    e = html_escape
    phone = blank_to_null("customer_phone")
    rows = F.array_join(F.transform("items", lambda i: F.concat(
        F.lit("<tr>"),
        _cell(F.concat(e(i["name"]), F.lit(" "), e(F.coalesce(i["strength"], F.lit(""))))),
        _cell(e(i["batch_no"])), _cell(e(i["quantity"])),
        _cell(e(format_money(i["unit_price"]))), _cell(e(format_money(i["line_total"]))),
        F.lit("</tr>"))), "")
    discount = F.concat(F.lit("<tr><th>Discount</th><td>"), e(format_money(_amount("discount"))),
                        F.lit("</td></tr>"))
    if hide_zero_discount:
        discount = F.when(F.coalesce(_amount("discount"), F.lit(0)) != 0, discount).otherwise(F.lit(""))
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Invoice "),
        e(F.col("bill_no")), F.lit("</title></head><body><h1>"), F.lit(SHOP_NAME),
        F.lit("</h1><p>Bill No: "), e(F.col("bill_no")),
        F.lit("<br>Customer: "), e(or_default("customer_name", WALK_IN)),
        F.when(phone.isNotNull(), F.concat(F.lit("<br>Phone: "), e(phone))).otherwise(F.lit("")),
        F.lit("<br>Date: "), e(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")),
        F.lit("<br>Payment: "), e(F.col("payment_method")),
        F.lit("</p><table><thead><tr><th>Medicine</th><th>Batch</th><th>Qty</th>"
              "<th>Unit Price</th><th>Total</th></tr></thead><tbody>"),
        rows,
        F.lit("</tbody></table><table><tr><th>Subtotal</th><td>"),
        e(format_money(_amount("subtotal"))), F.lit("</td></tr>"),
        discount,
        F.lit("<tr><th>Total</th><td>"), e(format_money(_amount("total_amount"))),
        F.lit("</td></tr></table><p>Thank you.</p></body></html>"))
    return html


def invoice_html(details: DataFrame, hide_zero_discount: bool = False) -> DataFrame:
    """Per bill, the HTML invoice."""
    return details.select("bill_id", invoice_html_column(hide_zero_discount).alias("html"))


def invoice_documents(details: DataFrame) -> DataFrame:
    """Per bill: the screen HTML and the print HTML, which hides a zero discount."""
    return details.select("bill_id", invoice_html_column(False).alias("html"),
                          invoice_html_column(True).alias("print_html"))


def invoice_outbox(details: DataFrame, recipients: DataFrame | None = None) -> DataFrame:
    """One message per bill that has a recipient: given address first, else the bill's email."""
    d = details
    if recipients is not None:
        given = recipients.select("bill_id", F.col("to_email"))
        d = d.join(given, "bill_id", "left")
    else:
        d = d.withColumn("to_email", F.lit(None).cast("string"))
    stored = F.when(F.trim(F.col("customer_email")) != "", F.col("customer_email"))
    recipient = F.coalesce(blank_to_null("to_email"), stored)
    d = d.withColumn("recipient", recipient).where(F.col("recipient").isNotNull())
    return d.select("bill_id", "recipient",
                    F.concat(F.lit(SUBJECT_PREFIX), F.col("bill_no")).alias("subject"),
                    invoice_text_column().alias("text_body"),
                    invoice_html_column(False).alias("html_body"))
