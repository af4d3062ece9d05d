"""A small invented shop: two staff, five medicines, seven batches, one receipt per batch.

All names and figures are made up for the tests. Medicine 1 has three batches that expire in
another order than they came in; medicine 3 runs out of date the day after ``AS_OF``.
"""

from __future__ import annotations

import datetime as dt

from shelfwise.sources.tables import ALL_SCHEMAS, Tables

T0 = dt.datetime(2025, 8, 4, 7, 30, 0)

STAFF = [(1, "Mira Okoye", "mira", "admin", 1, T0), (2, "Jon Petrov", "jon", "desk", 1, T0)]

MEDICINES = [
    (1, "Velorin", "100 ml", "Syrup", "North", 12, 1, T0),
    (2, "Tarnox", "5 mg", "Tablet", "North", 30, 1, T0),
    (3, "Quillam", "2 %", "Gel", "Harbour", 4, 1, T0),
    (4, "Ostrane", "10 ml", "Drops", "Harbour", 8, 1, T0),
    (5, "Brimed", "25 mcg", "Patch", "Lane", 6, 1, T0),
]

# batch_id, medicine_id, added, expiry, quantity, price
BATCHES = [
    (1, 2, "2025-11-03", "2026-04-02", 40, 2.5),
    (2, 1, "2025-09-14", "2027-01-20", 25, 11.0),
    (3, 1, "2025-12-01", "2026-03-31", 18, 12.5),
    (4, 1, "2026-01-22", "2026-07-05", 30, 12.0),
    (5, 3, "2026-02-02", "2026-03-11", 9, 7.25),
    (6, 4, "2025-10-10", "2028-02-28", 200, 0.8),
    (7, 5, "2026-02-20", "2026-06-08", 14, 33.0),
]

AS_OF = dt.date(2026, 3, 10)


def batch_rows(batches=BATCHES, names=None):
    names = names or {m[0]: m[1] for m in MEDICINES}
    return [(b, m, f"{a}_{names[m]}_{e}", q, a, e, p, "Supplier One",
             dt.datetime.fromisoformat(a + " 09:00:00")) for b, m, a, e, q, p in batches]


def movement_rows(batches=BATCHES):
    return [(b, m, b, "stock_added", q, None, "Batch stock added", 1,
             dt.datetime.fromisoformat(a + " 09:00:00")) for b, m, a, e, q, p in batches]


def seed(spark, staff=STAFF, medicines=MEDICINES, batches=BATCHES) -> Tables:
    """The seed shop as stored tables (no bills yet)."""
    mk = lambda name, rows: spark.createDataFrame(rows, ALL_SCHEMAS[name])
    return Tables(spark, None, {
        "staff": mk("staff", staff),
        "medicines": mk("medicines", medicines),
        "medicine_batches": mk("medicine_batches", batch_rows(batches)),
        "bills": mk("bills", []),
        "bill_items": mk("bill_items", []),
        "stock_movements": mk("stock_movements", movement_rows(batches)),
    })


def orders(spark, specs):
    """Sale requests from (order_id, minutes after 10:00 on AS_OF, lines, discount, created_by).

    Each line is (medicine_id, quantity, batch_id).
    """
    rows = []
    base = dt.datetime.combine(AS_OF, dt.time(10, 0))
    for order_id, minute, lines, discount, user in specs:
        at = base + dt.timedelta(minutes=minute)
        rows.append((order_id, at, at, "Made-up Customer", None, None, user, discount, "Cash",
                     [{"medicine_id": m, "quantity": q, "batch_id": b} for m, q, b in lines]))
    return spark.createDataFrame(rows, ALL_SCHEMAS["order_requests"])
