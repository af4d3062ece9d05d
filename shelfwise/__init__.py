"""Spark jobs for a pharmacy's perishable inventory and sales.

From the shop's stored tables (staff, medicines, dated batches, bills, bill lines and the
stock ledger) and its request feeds (sale orders, batch receipts and edits, catalogue and
staff changes), the package computes sellable stock, reorder and expiry alerts,
first-expiry-first-out allocation, bulk billing, sales reports, invoices, exports and
data-quality audits.

Layout:

* ``sources``   typed scans of the stored tables and request feeds, quarantine of bad rows
* ``functions`` column expressions shared by the operators (dates, money, labels, patterns)
* ``operators`` DataFrame-in, DataFrame-out building blocks (stock, alerts, sales, ...)
* ``plans``     multi-step jobs that admit orders and apply requests, writing new table versions
* ``streaming`` Structured Streaming jobs over growing feeds
* ``jobs``      ready-to-run reports taking ``(spark, root)``
"""

__all__ = ["jobs"]
