"""Applying catalogue, batch and staff change requests in request order.

Each request feed is applied as one set-at-a-time job: validity that does not depend on
earlier requests is decided per row; what does depend on earlier requests (a batch's
previous quantity, whether a medicine still exists, its current active flag) is derived
per key with grouped aggregates and ordered windows over that key's requests only.
Every job returns ``(new tables, outcomes)``; the caller writes them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import batch_number, iso_date
from shelfwise.operators.sequence import assign_ids
from shelfwise.session import stage
from shelfwise.sources.tables import STORED_SCHEMAS

RECEIPT_NOTE = "Batch stock added"
ADJUSTMENT_NOTE = "Batch quantity adjusted"
DEFAULT_BATCH_USER = 1
DEFAULT_REORDER_LEVEL = 10


# ---------------------------------------------------------------- batch requests

def validate_batch_requests(requests: DataFrame) -> DataFrame:
    """Per request: every reason it is invalid, its parsed dates and filled defaults."""
    added, expiry = iso_date("date_of_adding"), iso_date("expiry_date")
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(added.isNull(), F.lit("invalid_date_of_adding")),
        F.when(expiry.isNull(), F.lit("invalid_expiry_date")),
        F.when(F.col("quantity_available") < 0, F.lit("negative_quantity")),
        F.when(F.col("unit_price") < 0, F.lit("negative_price")))))
    return requests.select(
        "request_seq", (F.size(reasons) == 0).alias("is_valid"), reasons.alias("reasons"),
        added.alias("date_of_adding"), expiry.alias("expiry_date"),
        F.coalesce("supplier", F.lit("")).alias("supplier"),
        F.coalesce("created_by", F.lit(DEFAULT_BATCH_USER)).cast("bigint").alias("created_by"))


def apply_batch_requests(t, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Receipts add a batch and a stock_added movement; edits replace a batch's fields and
    log the change in quantity as an adjustment. Returns new tables and one outcome per request.
    """
    stored = t.medicine_batches
    names = t.medicines.select("medicine_id", F.col("name").alias("_name"))
    staff_ids = F.broadcast(t.staff.select(F.col("user_id").alias("_user"),
                                           F.lit(True).alias("_user_ok")).distinct())
    r = (requests
         .withColumn("_user", F.coalesce("created_by", F.lit(DEFAULT_BATCH_USER)).cast("bigint"))
         .join(staff_ids, "_user", "left")
         .join(names, "medicine_id", "left")
         .withColumn("_receipt", F.col("batch_id").isNull()))
    # Receipt ids are assigned to every receipt that passes its own checks, in request order.
    receipt_ok = (iso_date("date_of_adding").isNotNull() & iso_date("expiry_date").isNotNull()
                  & (F.col("quantity_available") >= 0) & (F.col("unit_price") >= 0)
                  & F.col("_name").isNotNull() & F.col("_user_ok").isNotNull())
    receipts = assign_ids(r.where(F.col("_receipt") & receipt_ok).select("request_seq"), ["request_seq"],
                          t.last_id("medicine_batches"), "_new_id")
    r = r.join(receipts, "request_seq", "left")
    created = receipts.select(F.col("_new_id").alias("batch_id"), F.col("request_seq").alias("_born"))
    known = stored.select("batch_id", F.lit(-1).cast("bigint").alias("_born")).unionByName(created)
    r = r.join(known.withColumnRenamed("_born", "_batch_born"), "batch_id", "left")
    reason = (F.when(iso_date("date_of_adding").isNull() | iso_date("expiry_date").isNull(), F.lit("invalid_date"))
              .when((F.col("quantity_available") < 0) | (F.col("unit_price") < 0), F.lit("negative_value"))
              .when(~F.col("_receipt") & ~F.coalesce(F.col("_batch_born") < F.col("request_seq"), F.lit(False)),
                    F.lit("unknown_batch"))
              .when(F.col("_name").isNull(), F.lit("unknown_medicine"))
              .when(F.col("_user_ok").isNull(), F.lit("unknown_user")))
    r = (r.withColumn("reason", reason)
         .withColumn("batch_id", F.coalesce("batch_id", "_new_id"))
         .withColumn("_batch_no", batch_number("date_of_adding", "_name", "expiry_date")))
    applied = r.where(F.col("reason").isNull())

    # Quantity before each applied request on a batch: the previous applied request's
    # quantity, else the stored balance. Windows are per batch, over its own requests.
    per_batch = Window.partitionBy("batch_id").orderBy("request_seq")
    before = (applied.join(stored.select("batch_id", F.col("quantity_available").alias("_stored_qty")),
                           "batch_id", "left")
              .withColumn("_prev", F.lag("quantity_available").over(per_batch))
              .withColumn("_old", F.coalesce("_prev", "_stored_qty"))
              .withColumn("quantity_change",
                          F.when(F.col("_receipt"), F.col("quantity_available"))
                          .otherwise(F.col("quantity_available") - F.col("_old"))))
    outcomes = (r.join(before.select("request_seq", "quantity_change"), "request_seq", "left")
                .select("request_seq",
                        F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
                        "reason", F.when(F.col("reason").isNull() | ~F.col("_receipt"), F.col("batch_id"))
                        .alias("batch_id"),
                        F.when(F.col("reason").isNull(), F.col("quantity_change").cast("bigint"))
                        .alias("quantity_change")))

    cols = STORED_SCHEMAS["medicine_batches"].fieldNames()
    latest = (applied.groupBy("batch_id").agg(F.max_by(F.struct(
        "medicine_id", F.col("_batch_no").alias("batch_no"), "quantity_available",
        "date_of_adding", "expiry_date", "unit_price", "supplier",
        F.col("requested_at").alias("created_at"), "_receipt"), F.col("request_seq")).alias("v"),
        F.min(F.when(F.col("_receipt"), F.col("requested_at"))).alias("_received_at"))
        .select("batch_id", "v.*", "_received_at"))
    kept = stored.join(latest.select("batch_id"), "batch_id", "left_anti")
    edited = (latest.join(stored.select("batch_id", F.col("created_at").alias("_old_created")), "batch_id", "left")
              .withColumn("created_at", F.coalesce("_old_created", "_received_at"))
              .withColumn("supplier", F.coalesce("supplier", F.lit("")))
              .select(*cols))
    batches = kept.select(*cols).unionByName(edited)

    logged = before.where(F.col("_receipt") | (F.col("quantity_change") != 0))
    logged = assign_ids(logged, ["request_seq"], t.last_id("stock_movements"), "movement_id")
    movements = logged.select(
        "movement_id", "medicine_id", "batch_id",
        F.when(F.col("_receipt"), F.lit("stock_added")).otherwise(F.lit("adjustment")).alias("movement_type"),
        F.col("quantity_change").cast("bigint"), F.lit(None).cast("bigint").alias("reference_id"),
        F.when(F.col("_receipt"), F.lit(RECEIPT_NOTE)).otherwise(F.lit(ADJUSTMENT_NOTE)).alias("notes"),
        F.col("_user").alias("created_by"), F.col("requested_at").alias("created_at"))
    return {"medicine_batches": batches, "new_movements": movements}, outcomes


# ---------------------------------------------------------------- medicine requests

def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def apply_medicine_requests(t, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Catalogue additions, edits, active-flag toggles and deletions, in request order."""
    meds = t.medicines
    invalid = _blank("name") | F.coalesce(F.col("reorder_level") < 0, F.lit(False))
    r = requests.withColumn("_invalid", invalid)
    adds = assign_ids(r.where((F.col("action") == "add") & ~F.col("_invalid")).select("request_seq"),
                      ["request_seq"], t.last_id("medicines"), "_new_id")
    r = r.join(adds, "request_seq", "left")

    born = (meds.select("medicine_id", F.lit(-1).cast("bigint").alias("_born"))
            .unionByName(adds.select(F.col("_new_id").alias("medicine_id"), F.col("request_seq").alias("_born"))))
    billed = stage(t.bill_items.select("medicine_id").distinct(), "billed-medicines").withColumn("_billed", F.lit(True))
    targeted = r.where(F.col("action") != "add")
    # First delete after a medicine exists, for medicines without bill history, removes it.
    # Staged, so that Spark knows how few there are before it joins the ledger, of which one medicine may hold much.
    first_delete = stage(targeted.where(F.col("action") == "delete")
                         .join(born, "medicine_id").where(F.col("request_seq") > F.col("_born"))
                         .join(billed, "medicine_id", "left_anti")
                         .groupBy("medicine_id").agg(F.min("request_seq").alias("_deleted_at")), "deleted-medicines")
    facts = born.join(first_delete, "medicine_id", "left").join(billed, "medicine_id", "left")
    targeted = targeted.join(facts, "medicine_id", "left")
    exists = (F.col("_born").isNotNull() & (F.col("_born") < F.col("request_seq"))
              & (F.col("_deleted_at").isNull() | (F.col("request_seq") <= F.col("_deleted_at"))))
    status = (F.when(~exists, F.lit("not_found"))
              .when(F.col("action") == "update",
                    F.when(F.col("_invalid"), F.lit("rejected")).otherwise(F.lit("applied")))
              .when(F.col("action") == "toggle", F.lit("applied"))
              .when(F.col("action") == "delete",
                    F.when(F.col("_billed").isNotNull(), F.lit("deactivated")).otherwise(F.lit("deleted")))
              .otherwise(F.lit("rejected")))
    # Staged, like the changes below: else the task that writes the catalogue would sort it anew for every use of them.
    targeted = stage(targeted.withColumn("status", status), "medicine-requests")
    added = r.where(F.col("action") == "add").select(
        "request_seq", "action",
        F.when(F.col("_invalid"), F.lit("rejected")).otherwise(F.lit("applied")).alias("status"),
        F.col("_new_id").alias("medicine_id"))
    outcomes = added.unionByName(targeted.select("request_seq", "action", "status", "medicine_id"))

    # Final state per medicine. Active flag: the last "set" (an update's flag, or 0 for a
    # deactivation), then each toggle turns 1 into 0 and anything else into 1.
    ok = targeted.where(F.col("status").isin("applied", "deactivated"))
    sets = ok.where(F.col("action").isin("update", "delete")).select(
        "medicine_id", "request_seq",
        F.when(F.col("action") == "update", F.coalesce("is_active", F.lit(1))).otherwise(F.lit(0)).alias("_set"))
    last_set = sets.groupBy("medicine_id").agg(F.max_by(F.struct("request_seq", "_set"), "request_seq").alias("s"))
    last_update = (ok.where(F.col("action") == "update").groupBy("medicine_id")
                   .agg(F.max_by(F.struct("name", "strength", "category", "manufacturer",
                                          "reorder_level"), "request_seq").alias("u")))
    toggles = (ok.where(F.col("action") == "toggle").select("medicine_id", "request_seq")
               .join(last_set.select("medicine_id", F.col("s.request_seq").alias("_after")), "medicine_id", "left")
               .where(F.col("_after").isNull() | (F.col("request_seq") > F.col("_after")))
               .groupBy("medicine_id").agg(F.count(F.lit(1)).alias("_flips")))
    changes = stage(last_set.join(last_update, "medicine_id", "full").join(toggles, "medicine_id", "full"), "medicine-changes")
    new_rows = (r.where((F.col("action") == "add") & F.col("_new_id").isNotNull())
                .select(F.col("_new_id").alias("medicine_id"), "name",
                        F.coalesce("strength", F.lit("")).alias("strength"),
                        F.coalesce("category", F.lit("")).alias("category"),
                        F.coalesce("manufacturer", F.lit("")).alias("manufacturer"),
                        F.coalesce("reorder_level", F.lit(DEFAULT_REORDER_LEVEL)).cast("bigint").alias("reorder_level"),
                        F.lit(1).cast("bigint").alias("is_active"),
                        F.col("requested_at").alias("created_at")))
    deleted = first_delete.select("medicine_id")
    base = meds.unionByName(new_rows).join(deleted, "medicine_id", "left_anti")
    v = F.coalesce(F.col("s._set"), F.col("is_active"))
    first_flip = F.when(v == 1, F.lit(0)).otherwise(F.lit(1))
    flips = F.coalesce(F.col("_flips"), F.lit(0))
    active = (F.when(flips == 0, v).when(flips % 2 == 1, first_flip).otherwise(1 - first_flip))
    cols = STORED_SCHEMAS["medicines"].fieldNames()
    new_meds = (base.join(changes, "medicine_id", "left")
                .select("medicine_id",
                        F.when(F.col("u").isNotNull(), F.col("u.name")).otherwise(F.col("name")).alias("name"),
                        *[F.when(F.col("u").isNotNull(), F.coalesce(F.col(f"u.{c}"), F.lit("")))
                          .otherwise(F.col(c)).alias(c) for c in ("strength", "category", "manufacturer")],
                        F.when(F.col("u").isNotNull(), F.coalesce(F.col("u.reorder_level"),
                                                                 F.lit(DEFAULT_REORDER_LEVEL)))
                        .otherwise(F.col("reorder_level")).cast("bigint").alias("reorder_level"),
                        active.cast("bigint").alias("is_active"), "created_at")
                .select(*cols))
    tables = {
        "medicines": new_meds,
        "medicine_batches": t.medicine_batches.join(deleted, "medicine_id", "left_anti"),
        "stock_movements": t.stock_movements.join(deleted, "medicine_id", "left_anti"),
    }
    return tables, outcomes


# ---------------------------------------------------------------- staff requests

STAFF_OUTCOME = T.StructType([T.StructField("request_seq", T.LongType()),
                              T.StructField("action", T.StringType()),
                              T.StructField("status", T.StringType()),
                              T.StructField("user_id", T.LongType())])
ROLES = ("admin", "desk")


def apply_staff_requests(t, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Staff additions, toggles and deletions in request order.

    Whether a delete may remove an admin depends on every earlier toggle of every user,
    so the requests are replayed in order. The staff table and its request feed have a
    fixed, small size, so the replay runs as one pandas group of staff plus requests.
    """
    last_id = t.last_id("staff")

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        """Applies staff requests one by one to the staff rows carried in the same frame.

        Defined here so that it travels to the Python workers with the job.
        """
        users = pdf[pdf["_kind"] == "user"].sort_values("user_id")
        reqs = pdf[pdf["_kind"] == "request"].sort_values("request_seq")
        state = {int(u.user_id): {"username": u.username, "role": u.role, "active": u.is_active,
                                  "in_use": bool(u.in_use)} for u in users.itertuples()}
        next_id = last_id
        out = []
        for q in reqs.itertuples():
            uid = None if pd.isna(q.user_id) else int(q.user_id)
            if q.action == "add":
                if q.role not in ROLES:
                    out.append((q.request_seq, q.action, "invalid_role", None))
                elif any(s["username"] == q.username for s in state.values()):
                    out.append((q.request_seq, q.action, "duplicate_username", None))
                else:
                    next_id += 1
                    state[next_id] = {"username": q.username, "role": q.role, "active": 1,
                                      "in_use": False, "name": q.name}
                    out.append((q.request_seq, q.action, "applied", next_id))
            elif q.action == "toggle":
                if uid not in state:
                    out.append((q.request_seq, q.action, "not_found", uid))
                else:
                    state[uid]["active"] = 0 if state[uid]["active"] == 1 else 1
                    out.append((q.request_seq, q.action, "applied", uid))
            elif q.action == "delete":
                active_admins = sum(1 for s in state.values() if s["role"] == "admin" and s["active"] == 1)
                if uid not in state:
                    out.append((q.request_seq, q.action, "not_found", uid))
                elif state[uid]["role"] == "admin" and active_admins <= 1:
                    out.append((q.request_seq, q.action, "last_admin", uid))
                elif state[uid]["in_use"]:
                    out.append((q.request_seq, q.action, "in_use", uid))
                else:
                    del state[uid]
                    out.append((q.request_seq, q.action, "deleted", uid))
            else:
                out.append((q.request_seq, q.action, "unknown_action", uid))
        return pd.DataFrame(out, columns=["request_seq", "action", "status", "user_id"])

    users = t.staff
    creators = (t.bills.select(F.col("created_by").alias("user_id"))
                .unionByName(t.stock_movements.select(F.col("created_by").alias("user_id")))
                .where(F.col("user_id").isNotNull()).distinct().withColumn("_in_use", F.lit(True)))
    u = (users.join(creators, "user_id", "left")
         .select(F.lit("user").alias("_kind"), "user_id", "username", "role", "is_active",
                 F.coalesce("_in_use", F.lit(False)).alias("in_use"),
                 F.lit(None).cast("bigint").alias("request_seq"), F.lit(None).cast("string").alias("action"),
                 "name"))
    q = requests.select(F.lit("request").alias("_kind"), "user_id", "username", "role",
                        F.lit(None).cast("bigint").alias("is_active"), F.lit(False).alias("in_use"),
                        "request_seq", "action", "name")
    outcomes = (u.unionByName(q).withColumn("_g", F.lit(0)).groupBy("_g")
                .applyInPandas(lambda pdf: replay(pdf.drop(columns=["_g"])), STAFF_OUTCOME))
    applied = outcomes.where(F.col("status") == "applied")
    added = (applied.where(F.col("action") == "add")
             .join(requests.select("request_seq", "name", "username", "role", "requested_at"), "request_seq")
             .select("user_id", "name", "username", "role", F.lit(1).cast("bigint").alias("is_active"),
                     F.col("requested_at").alias("created_at")))
    flips = (applied.where(F.col("action") == "toggle").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("_flips")))
    removed = outcomes.where(F.col("status") == "deleted").select("user_id")
    v = F.col("is_active")
    first_flip = F.when(v == 1, F.lit(0)).otherwise(F.lit(1))
    n = F.coalesce("_flips", F.lit(0))
    cols = STORED_SCHEMAS["staff"].fieldNames()
    staff = (users.unionByName(added).join(removed, "user_id", "left_anti")
             .join(flips, "user_id", "left")
             .withColumn("is_active", F.when(n == 0, v).when(n % 2 == 1, first_flip)
                         .otherwise(1 - first_flip).cast("bigint"))
             .select(*cols))
    return {"staff": staff}, outcomes


# Reference SQL (DuckDB, tables as views) used by the tests.
VALIDATE_BATCH_REQUESTS_SQL = """
WITH r AS (SELECT *,
             CASE WHEN regexp_full_match(date_of_adding, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(date_of_adding AS DATE) END AS added,
             CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(expiry_date AS DATE) END AS expiry
           FROM batch_requests),
v AS (SELECT *, list_sort(list_filter([
        CASE WHEN added IS NULL THEN 'invalid_date_of_adding' END,
        CASE WHEN expiry IS NULL THEN 'invalid_expiry_date' END,
        CASE WHEN quantity_available < 0 THEN 'negative_quantity' END,
        CASE WHEN unit_price < 0 THEN 'negative_price' END], lambda x: x IS NOT NULL)) AS reasons FROM r)
SELECT request_seq, len(reasons) = 0 AS is_valid, reasons, added AS date_of_adding, expiry AS expiry_date,
       COALESCE(supplier, '') AS supplier, CAST(COALESCE(created_by, 1) AS BIGINT) AS created_by
FROM v
"""
