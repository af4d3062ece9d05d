"""Invoice text layout and HTML escaping on one posted bill of the seed shop."""

from __future__ import annotations

import datetime as dt

from fixture_tables import AS_OF, seed
from shelfwise.operators import invoices
from shelfwise.plans import posting
from shelfwise.sources.tables import ALL_SCHEMAS


def test_invoice_text_and_html(spark):
    t = seed(spark)
    at = dt.datetime.combine(AS_OF, dt.time(10, 5, 7))
    # Made-up customer; the name carries markup to check escaping.
    order = spark.createDataFrame(
        [(1, at, at, "Ann <b>&</b>", "ann@example.invalid", "98765", 1, 5.0, "UPI",
          [{"medicine_id": 1, "quantity": 40, "batch_id": None}])], ALL_SCHEMAS["order_requests"])
    run = posting.post(spark, t, order, AS_OF)
    t2 = posting.with_run(t, {"bills": run.bills, "bill_items": run.bill_items,
                              "stock_movements": run.movements, "medicine_batches": run.batches})
    details = invoices.bill_detail(t2.bills, t2.bill_items, t2.medicines, t2.medicine_batches, t2.staff)
    text = invoices.invoice_text(details).collect()[0].text
    assert text.split("\n") == [
        "Bill No: INV-20260310100507",
        "Customer: Ann <b>&</b>",
        "Phone: 98765",
        "Date: 2026-03-10 10:05:07",
        "Payment: UPI",
        "",
        "Items:",
        "- Velorin 100 ml | Batch 2025-12-01_Velorin_2026-03-31 | Qty 18 | ₹12.50 | ₹225.00",
        "- Velorin 100 ml | Batch 2026-01-22_Velorin_2026-07-05 | Qty 22 | ₹12.00 | ₹264.00",
        "",
        "Subtotal: ₹489.00",
        "Discount: ₹5.00",
        "Total: ₹484.00",
        "",
        "Thank you.",
    ]
    docs = invoices.invoice_documents(details).collect()[0]
    assert "Ann &lt;b&gt;&amp;&lt;/b&gt;" in docs.html and "<b>&</b>" not in docs.html
    assert "Discount" in docs.print_html
    outbox = invoices.invoice_outbox(details).collect()[0]
    assert outbox.recipient == "ann@example.invalid"
    assert outbox.subject == "Pharmacy Bill INV-20260310100507" and outbox.text_body == text
