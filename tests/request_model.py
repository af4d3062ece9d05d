"""Applying staff, catalogue and batch requests one by one, as a check for the set-based jobs."""

from __future__ import annotations

from sequential_model import iso_date


def apply_staff(rows, requests, used):
    """New staff rows by id, outcomes ``(seq, action, status, user_id)`` and the greatest id ever held."""
    staff, out = {r["user_id"]: dict(r) for r in rows}, []
    last = max(staff, default=0)
    for q in sorted(requests, key=lambda q: q["request_seq"]):
        uid, action = q["user_id"], q["action"]
        admins = sum(s["role"] == "admin" and s["is_active"] == 1 for s in staff.values())
        if action == "add":
            if q["role"] not in ("admin", "desk"):
                status, uid = "invalid_role", None
            elif any(s["username"] == q["username"] for s in staff.values()):
                status, uid = "duplicate_username", None
            else:
                last += 1
                status, uid = "applied", last
                staff[uid] = {"role": q["role"], "username": q["username"], "is_active": 1}
        elif uid not in staff:
            status = "not_found"
        elif action == "toggle":
            status = "applied"
            staff[uid]["is_active"] = 0 if staff[uid]["is_active"] == 1 else 1
        elif staff[uid]["role"] == "admin" and admins <= 1:
            status = "last_admin"
        elif uid in used:
            status = "in_use"
        else:
            status = "deleted"
            del staff[uid]
        out.append((q["request_seq"], action, status, uid))
    return staff, out, last


def apply_medicines(rows, requests, billed):
    """New catalogue rows by id, outcomes ``(seq, action, status, medicine_id)`` and deleted ids."""
    meds, out, deleted = {r["medicine_id"]: dict(r) for r in rows}, [], set()
    last = max(meds, default=0)
    for q in sorted(requests, key=lambda q: q["request_seq"]):
        mid, action = q["medicine_id"], q["action"]
        bad = not (q["name"] or "").strip(" ") or (q["reorder_level"] is not None and q["reorder_level"] < 0)
        level = 10 if q["reorder_level"] is None else q["reorder_level"]
        if action == "add":
            if bad:
                status, mid = "rejected", None
            else:
                last += 1
                status, mid = "applied", last
                meds[mid] = {"name": q["name"], "reorder_level": level, "is_active": 1}
        elif mid not in meds:
            status = "not_found"
        elif action == "update":
            status = "rejected" if bad else "applied"
            if not bad:
                meds[mid] |= {"name": q["name"], "reorder_level": level,
                              "is_active": 1 if q["is_active"] is None else q["is_active"]}
        elif action == "toggle":
            status = "applied"
            meds[mid]["is_active"] = 0 if meds[mid]["is_active"] == 1 else 1
        elif mid in billed:
            status = "deactivated"
            meds[mid]["is_active"] = 0
        else:
            status = "deleted"
            del meds[mid]
            deleted.add(mid)
        out.append((q["request_seq"], action, status, mid))
    return meds, out, deleted


def apply_batches(rows, requests, medicines, staff, last):
    """New batches by id and outcomes ``(seq, status, reason, batch_id, change)``; ``last`` is the greatest id ever held."""
    batches, out = {r["batch_id"]: dict(r) for r in rows}, []
    for q in sorted(requests, key=lambda q: q["request_seq"]):
        bid, user = q["batch_id"], 1 if q["created_by"] is None else q["created_by"]
        reason = None
        if iso_date(q["date_of_adding"]) is None or iso_date(q["expiry_date"]) is None:
            reason = "invalid_date"
        elif q["quantity_available"] < 0 or q["unit_price"] < 0:
            reason = "negative_value"
        elif bid is not None and bid not in batches:
            reason = "unknown_batch"
        elif q["medicine_id"] not in medicines:
            reason = "unknown_medicine"
        elif user not in staff:
            reason = "unknown_user"
        if reason:
            out.append((q["request_seq"], "rejected", reason, bid, None))
            continue
        old = 0
        if bid is None:
            last += 1
            bid = last
        else:
            old = batches[bid]["quantity_available"]
        batches[bid] = {k: q[k] for k in ("medicine_id", "quantity_available", "expiry_date", "unit_price")} | {"batch_id": bid}
        out.append((q["request_seq"], "applied", None, bid, q["quantity_available"] - old))
    return batches, out
