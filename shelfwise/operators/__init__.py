"""DataFrame-in, DataFrame-out operators: stock, alerts, sales, history, invoices, exports, audits."""
