"""A one-order-at-a-time model of sale posting, used as the brute-force check for the
distributed admission and allocation jobs. It follows the posting rules literally:
orders in (ordered_at, order_id) order, each line drawing from current balances.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def iso_date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def cents(x) -> Decimal | None:
    if x is None:
        return None
    return Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def sellable(batches, as_of):
    """batch_id -> dict for batches with units and a valid expiry on or after as_of."""
    out = {}
    for b in batches:
        exp = iso_date(b["expiry_date"])
        if b["quantity_available"] > 0 and exp is not None and exp >= as_of:
            out[b["batch_id"]] = {**b, "expiry": exp}
    return out


def distinct_orders(orders):
    seen, out = set(), []
    for o in orders:
        if o["order_id"] not in seen:
            seen.add(o["order_id"])
            out.append(o)
    return out


def post(orders, medicines, batches, staff, as_of, order_key=("ordered_at", "order_id"),
         balances=None):
    """Returns (outcomes by order_id, draws list, final balances by batch_id).

    ``balances`` may carry balances from an earlier run (batch_id -> quantity).
    ``as_of`` may be a date, or a function of the order giving the day it is judged on.
    """
    if callable(as_of):
        return _post_by_day(orders, medicines, batches, staff, as_of, order_key)
    active = {m["medicine_id"] for m in medicines if m["is_active"] == 1}
    staff_ids = {s["user_id"] for s in staff}
    batches = [dict(b) for b in batches]
    if balances:
        for b in batches:
            if b["batch_id"] in balances:
                b["quantity_available"] = balances[b["batch_id"]]
    sell = sellable(batches, as_of)
    left = {bid: b["quantity_available"] for bid, b in sell.items()}
    by_med: dict[int, list] = {}
    for bid, b in sorted(sell.items(), key=lambda kv: (kv[1]["expiry"], kv[0])):
        by_med.setdefault(b["medicine_id"], []).append(bid)
    outcomes, draws = {}, []
    for o in sorted(distinct_orders(orders), key=lambda o: tuple(o[k] for k in order_key)):
        lines = o["lines"] or []
        reason, tmp, mine = None, dict(left), []
        if not lines:
            reason = "empty_cart"
        elif any(ln["quantity"] is None or ln["quantity"] <= 0 for ln in lines):
            reason = "invalid_quantity"
        else:
            for no, ln in enumerate(lines, start=1):
                med, q, pin = ln["medicine_id"], ln["quantity"], ln["batch_id"]
                if med is None or med not in active:
                    reason = "medicine_unavailable"
                    break
                if pin not in (None, 0):
                    if pin in sell and sell[pin]["medicine_id"] == med and tmp[pin] >= q:
                        tmp[pin] -= q
                        mine.append((no, med, pin, q))
                    else:
                        reason = "insufficient_stock"
                        break
                else:
                    need = q
                    for bid in by_med.get(med, []):
                        if need == 0:
                            break
                        take = min(need, tmp[bid])
                        if take > 0:
                            tmp[bid] -= take
                            need -= take
                            mine.append((no, med, bid, take))
                    if need > 0:
                        reason = "insufficient_stock"
                        break
            if reason is None:
                user = 2 if o["created_by"] is None else o["created_by"]
                if user not in staff_ids:
                    reason = "unknown_user"
        if reason is not None:
            outcomes[o["order_id"]] = {"status": "rejected", "reason": reason,
                                       "subtotal": None, "discount": None, "total_amount": None}
            continue
        left = tmp
        subtotal = sum((cents(sell[bid]["unit_price"]) * q for _, _, bid, q in mine), Decimal("0.00"))
        disc = cents(o["discount"]) if o["discount"] is not None else Decimal("0.00")
        disc = max(Decimal("0.00"), min(disc, subtotal))
        outcomes[o["order_id"]] = {"status": "accepted", "reason": None, "subtotal": subtotal,
                                   "discount": disc, "total_amount": subtotal - disc}
        for no, med, bid, q in mine:
            draws.append({"order_id": o["order_id"], "line_no": no, "medicine_id": med,
                          "batch_id": bid, "quantity": q,
                          "unit_price": cents(sell[bid]["unit_price"])})
    final = {b["batch_id"]: b["quantity_available"] for b in batches}
    for bid, q in left.items():
        final[bid] = q
    return outcomes, draws, final


def allocate_fefo(orders, batches, as_of):
    """Unpinned lines with quantity > 0 draw cumulatively, partial fills allowed."""
    sell = sellable(batches, as_of)
    left = {bid: b["quantity_available"] for bid, b in sell.items()}
    by_med: dict[int, list] = {}
    for bid, b in sorted(sell.items(), key=lambda kv: (kv[1]["expiry"], kv[0])):
        by_med.setdefault(b["medicine_id"], []).append(bid)
    out = []
    for o in sorted(distinct_orders(orders), key=lambda o: (o["ordered_at"], o["order_id"])):
        for no, ln in enumerate(o["lines"] or [], start=1):
            q = ln["quantity"]
            if q is None or q <= 0 or ln["batch_id"] not in (None, 0):
                continue
            need = q
            for bid in by_med.get(ln["medicine_id"], []):
                take = min(need, left[bid])
                if take > 0:
                    left[bid] -= take
                    need -= take
                    out.append((o["order_id"], no, ln["medicine_id"], bid, take))
                if need == 0:
                    break
    return out


def allocate_pinned(orders, batches, as_of):
    sell = sellable(batches, as_of)
    left = {bid: b["quantity_available"] for bid, b in sell.items()}
    out = []
    for o in sorted(distinct_orders(orders), key=lambda o: (o["ordered_at"], o["order_id"])):
        for no, ln in enumerate(o["lines"] or [], start=1):
            q, pin = ln["quantity"], ln["batch_id"]
            if q is None or q <= 0 or pin in (None, 0):
                continue
            if pin in sell and sell[pin]["medicine_id"] == ln["medicine_id"]:
                take = min(q, left[pin])
                if take > 0:
                    left[pin] -= take
                    out.append((o["order_id"], no, ln["medicine_id"], pin, take))
    return out


def _post_by_day(orders, medicines, batches, staff, day_of, order_key):
    """Each order judged on its own day, balances carried from order to order."""
    batches = [dict(b) for b in batches]
    outcomes, draws = {}, []
    ordered = sorted(distinct_orders(orders), key=lambda o: tuple(o[k] for k in order_key))
    for o in ordered:
        balances = {b["batch_id"]: b["quantity_available"] for b in batches}
        out, d, final = post([o], medicines, batches, staff, day_of(o), order_key, balances)
        outcomes.update(out)
        draws += d
        for b in batches:
            b["quantity_available"] = final[b["batch_id"]]
    return outcomes, draws, {b["batch_id"]: b["quantity_available"] for b in batches}
