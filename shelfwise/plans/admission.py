"""Whole-order admission of sale requests in arrival sequence, without a per-order loop.

Orders are taken in (ordered_at, order_id) order (or by arrival time, for a stream). An order is accepted only if every line
can be filled from what earlier *accepted* orders left, and a rejected order consumes
nothing, so a later, smaller order may still succeed.

**Fit test by prefix sums.** Per medicine, rank its sellable batches by (expiry, batch id)
with stock ``r_b`` and cumulative stock ``R_{<=b}``; ``R`` is the medicine's total. For a
sequence of draws in which every draw fits, the state is fully described by running sums,
and a draw fits exactly when:

* an unpinned line: FEFO units so far (incl. this line) + pinned units so far <= ``R``;
* a line pinned to batch b: pinned units on b so far (incl.) <= ``r_b``, and FEFO units so
  far + pinned units on batches ranked <= b so far (incl.) <= ``R_{<=b}``.

So "does this order fit after this set of earlier orders" is a set of running sums.

**Rounds.** Each order is accepted, rejected or undecided. A round computes the running
sums twice, weighting earlier lines by "accepted" and by "accepted or undecided".
Failing against accepted orders alone means the order fails in truth (it can only see
less stock), so it is rejected; fitting even after all undecided orders as well means it
fits in truth, so it is accepted. The earliest undecided order sees only decided orders,
so each round settles at least it; contention is usually settled in a few rounds. The
decision table is staged in the shared work folder each round to keep the plan short.
So are the running sums over accepted orders: a later round starts from them, and takes up
only the orders that were still undecided, not all orders again.

Reasons are then derived for every rejected order against the final accepted set:
``empty_cart``, ``invalid_quantity``, then per line ``medicine_unavailable`` or
``insufficient_stock``, then ``unknown_user``.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import as_date
from shelfwise.operators.orders import DEFAULT_ORDER_USER, is_pinned, supply
from shelfwise.operators.sequence import running_sum
from shelfwise.operators.stock import distinct_orders
from shelfwise.session import drop_staged, small_broadcasts, stage

log = logging.getLogger(__name__)

ACCEPTED, REJECTED, UNDECIDED = "accepted", "rejected", "undecided"

#: Running sums of a medicine with more order lines than this are taken hour by hour, in several tasks.
BUSY_LINES = 50_000


class AdmissionDidNotSettle(RuntimeError):
    """Raised if a round settles no order, which the fit test rules out."""


def prepare(orders: DataFrame, medicines: DataFrame, batches: DataFrame, staff: DataFrame,
            as_of=None, sequence: str = "ordered_at") -> tuple[DataFrame, DataFrame, DataFrame, DataFrame | None]:
    """Order headers with static checks, their lines with supply facts, the supply, and
    (when each order is judged on its own day) the expiry points.

    ``sequence`` names the timestamp orders are processed by (``seq_at``). With ``as_of``
    every order is judged on that day; with ``as_of=None`` each order is judged on the
    UTC date of its ``seq_at`` (``day_at``), and batches expire as the days advance.
    """
    per_day = as_of is None
    base = (distinct_orders(orders)
            .withColumn("seq_at", F.col(sequence))
            .withColumn("day_at", F.to_date(F.col(sequence)) if per_day else as_date(as_of))
            .withColumn("_lines", F.coalesce("lines", F.array()))
            .withColumn("user", F.coalesce("created_by", F.lit(DEFAULT_ORDER_USER)).cast("bigint"))
            .join(F.broadcast(staff.select(F.col("user_id").alias("user"),
                                           F.lit(True).alias("user_known")).distinct()),
                  "user", "left")
            .withColumn("empty_cart", F.size("_lines") == 0)
            .withColumn("bad_quantity", F.exists(
                "_lines", lambda x: x["quantity"].isNull() | (x["quantity"] <= 0)))
            .withColumn("user_known", F.coalesce("user_known", F.lit(False))))
    heads = base.select("order_id", "seq_at", "day_at", "ordered_at", "received_at", "customer_name",
                        "customer_email", "customer_phone", "user", "discount",
                        "payment_method", "empty_cart", "bad_quantity", "user_known")
    lines = (base.where(~F.col("empty_cart") & ~F.col("bad_quantity"))
             .select("order_id", "seq_at", "day_at", F.posexplode("_lines").alias("pos", "line"))
             .select("order_id", "seq_at", "day_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                     F.col("line.medicine_id").alias("medicine_id"),
                     F.col("line.quantity").alias("q"), F.col("line.batch_id").alias("batch_id")))

    # Judged per day, every batch with a valid expiry on or after the first order day is
    # supply; the fit test removes expired units as the days pass.
    first_day = base.agg(F.min("day_at")).scalar() if per_day else as_of
    sup = supply(batches, first_day)
    totals = sup.groupBy("medicine_id").agg(F.sum("available").alias("R"),
                                            F.count(F.lit(1)).alias("K"))
    active = medicines.where(F.col("is_active") == 1).select(
        "medicine_id", F.lit(True).alias("available_medicine")).distinct()
    pin_facts = sup.select("batch_id", F.col("medicine_id").alias("batch_medicine"), "rank",
                           F.col("available").alias("r_b"), F.col("supply_after").alias("R_le"),
                           F.col("expiry").alias("batch_expiry"))
    lines = (lines
             .join(active, "medicine_id", "left")
             .join(totals, "medicine_id", "left")
             .withColumn("pinned", is_pinned())
             # Most lines name no batch: they get keys that match none, spread over all tasks.
             .withColumn("_batch", F.when(F.col("pinned"), F.col("batch_id"))
                         .otherwise(-1 - F.pmod("order_id", F.lit(4096))))
             .join(pin_facts.withColumnRenamed("batch_id", "_batch"), "_batch", "left").drop("_batch")
             .withColumn("available_medicine", F.coalesce("available_medicine", F.lit(False)))
             .withColumn("pin_ok", ~F.col("pinned") | (
                 F.col("batch_medicine").eqNullSafe(F.col("medicine_id"))
                 & F.coalesce(F.col("batch_expiry") >= F.col("day_at"), F.lit(False))))
             .withColumn("R", F.coalesce("R", F.lit(0)))
             .withColumn("K", F.coalesce("K", F.lit(0)))
             .withColumn("fq", F.when(~F.col("pinned"), F.col("q")).otherwise(F.lit(0)))
             .withColumn("pq", F.when(F.col("pinned"), F.col("q")).otherwise(F.lit(0))))
    points = None
    if per_day:
        # The day after each expiry date: batches ranked up to ``level`` are gone from then on.
        points = (sup.groupBy("medicine_id", "expiry")
                  .agg(F.max("rank").alias("level"), F.max("supply_after").alias("R_level"))
                  .join(totals.select("medicine_id", "K"), "medicine_id")
                  .select("medicine_id", F.date_add("expiry", 1).alias("day_at"), "level", "K",
                          "R_level"))
    return heads, lines, sup, points


def _own_sums(lines: DataFrame) -> DataFrame:
    """Per line, the order's own units so far on the same medicine, batch and rank prefix."""
    by_med = Window.partitionBy("order_id", "medicine_id").orderBy("line_no")
    by_batch = Window.partitionBy("order_id", "batch_id").orderBy("line_no")
    # Pinned units of the same order on batches ranked at or below this line's batch, so
    # far: a fold over the order's own pinned lines of the medicine (at most the cart).
    placed = F.col("pinned") & F.col("rank").isNotNull()
    pins = F.collect_list(F.when(placed, F.struct("line_no", "rank", "pq"))).over(
        Window.partitionBy("order_id", "medicine_id"))
    mine = F.aggregate(
        F.filter("_pins", lambda x: (x["line_no"] <= F.col("line_no")) & (x["rank"] <= F.col("rank"))),
        F.lit(0).cast("bigint"), lambda acc, x: acc + x["pq"])
    # Dealt out by order once, which serves all three windows.
    return (lines.repartition("order_id")
            .withColumn("own_f", F.sum("fq").over(by_med))
            .withColumn("own_p", F.sum("pq").over(by_med))
            .withColumn("own_pb", F.when(F.col("pinned"), F.sum("pq").over(by_batch)))
            .withColumn("_pins", pins).withColumn("own_pk", F.when(placed, mine)).drop("_pins"))


STREAM_ORDER = ["day_at", "seq_at", "order_id", "line_no"]
POINT_TIME = "0001-01-01 00:00:00"
#: What the fit test needs to know of a line besides running sums.
LINE_FACTS = ["R", "r_b", "R_le", "own_f", "own_p", "own_pb", "own_pk", "pinned", "available_medicine", "usable"]


def _stream_chunk():
    return F.struct(F.col("day_at"), F.date_trunc("hour", F.col("seq_at")))


def demand_stream(lines: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """The rows whose running sums decide every fit test, under one generic key.

    ``kind`` m: every line, keyed by medicine (FEFO and pinned units so far).
    ``kind`` b: pinned lines, keyed by batch (pinned units on that batch so far).
    ``kind`` k: pinned units on batches ranked at or below a given rank, by dyadic blocks
    of ranks keyed by (medicine, level, block). Each pinned line adds its units to one
    block per level (``tie`` 0) and reads the blocks that tile ranks 1 to its own rank,
    after its own addition (``tie`` 1). Rows grow with the logarithm of a
    medicine's batch count, not with the count itself.
    Expiry points (when orders are judged per day) enter the m and k streams at the start
    of their day with no units, so the sums there give the demand before that day.
    Static facts for the tests ride along on the ``m`` rows only.
    """
    facts = LINE_FACTS
    base = lines.withColumn("usable", F.col("available_medicine") & F.col("pin_ok"))
    keep = ["order_id", "seq_at", "day_at", "line_no", "fq", "pq", "rank", "medicine_id"]
    extra = [F.lit(False).alias("is_point"), F.lit(None).cast("bigint").alias("R_level")]
    m = base.select(*keep, F.lit("m").alias("kind"), F.col("medicine_id").alias("k1"),
                    F.lit(0).alias("k2"), F.lit(0).cast("bigint").alias("k3"), F.lit(0).alias("tie"),
                    *facts, *extra)
    nulls = [F.lit(None).cast(base.schema[c].dataType).alias(c) for c in facts]
    # Pinned lines that can draw at all: a sellable batch of the line's own medicine.
    pins = base.where(F.col("pinned") & F.col("rank").isNotNull() & F.col("pin_ok"))
    b = pins.select(*keep, F.lit("b").alias("kind"), F.col("batch_id").alias("k1"),
                    F.lit(0).alias("k2"), F.lit(0).cast("bigint").alias("k3"), F.lit(0).alias("tie"),
                    *nulls, *extra)
    levels = _levels(F.col("K"))
    # Each pinned line adds its units to one block per level of its medicine's ranks ...
    add = (pins.select(*keep, F.col("medicine_id").alias("k1"),
                       F.explode(F.sequence(F.lit(0), levels - 1)).alias("k2"))
           .select(*keep, F.lit("k").alias("kind"), "k1", "k2",
                   _shr(F.col("rank") - 1, F.col("k2")).cast("bigint").alias("k3"),
                   F.lit(0).alias("tie"), *nulls, *extra))
    # ... and reads, at its own rank, the blocks that tile ranks 1 to that rank.
    ask = _prefix_blocks(pins.select(*keep, F.col("medicine_id").alias("k1"), "K",
                                     F.col("rank").alias("_upto")))
    ask = ask.select(*keep, F.lit("k").alias("kind"), "k1", "k2", "k3", F.lit(1).alias("tie"),
                     *nulls, *extra).withColumn("pq", F.lit(0).cast("bigint"))
    zero_f = F.lit(0).cast(base.schema["fq"].dataType)
    out = (m.unionByName(b).unionByName(add.withColumn("fq", zero_f))
           .unionByName(ask.withColumn("fq", zero_f)))
    if points is not None:
        p = points.select(F.lit(-1).cast("bigint").alias("order_id"),
                          F.lit(POINT_TIME).cast("timestamp_ntz").alias("seq_at"), "day_at",
                          F.lit(-1).alias("line_no"), F.lit(0).cast("bigint").alias("fq"),
                          F.lit(0).cast("bigint").alias("pq"), F.lit(None).cast("int").alias("rank"),
                          "medicine_id", F.col("medicine_id").alias("k1"), "level", "K", "R_level")
        point_m = p.select(*keep, F.lit("m").alias("kind"), "k1", F.lit(0).alias("k2"),
                           F.lit(0).cast("bigint").alias("k3"), F.lit(0).alias("tie"), *nulls,
                           F.lit(True).alias("is_point"), "R_level")
        point_q = _prefix_blocks(p.withColumn("_upto", F.col("level").cast("int")))
        point_q = point_q.select(*keep, F.lit("k").alias("kind"), "k1", "k2", "k3", F.lit(1).alias("tie"),
                                 *nulls, F.lit(True).alias("is_point"), "R_level")
        out = out.unionByName(point_m).unionByName(point_q)
    return out


def _levels(k):
    """Number of dyadic levels needed for ranks 1..k: the bit length of k."""
    return F.length(F.bin(F.greatest(k, F.lit(1)).cast("bigint"))).cast("int")


def _prefix_blocks(df: DataFrame) -> DataFrame:
    """For each row, the dyadic blocks that tile ranks 1.._upto: level j (``k2``) and
    block index (``k3``) for every bit j set in ``_upto``."""
    levels = _levels(F.col("K"))
    rows = df.select("*", F.explode(F.sequence(F.lit(0), levels - 1)).alias("k2"))
    rows = rows.where(_shr(F.col("_upto"), F.col("k2")).bitwiseAND(F.lit(1)) == 1)
    return rows.withColumn("k3", (_shr(F.col("_upto"), F.col("k2") + 1) * 2).cast("bigint"))


def _shr(value, bits):
    """``value >> bits`` with the shift taken from a column."""
    return F.call_function("shiftright", value, bits)


SUMS = ["sa_f", "su_f", "sa_p", "su_p"]


def stream_sums(stream: DataFrame) -> DataFrame:
    """The stream with running sums over the ``w_a`` orders (``sa_``) and the ``w_u`` orders (``su_``).

    ``w_a`` and ``w_u`` are 0 or 1 for each order. Where the stream has ``base_f`` and
    ``base_p``, they count units of accepted orders that it no longer holds.
    """
    d = stream.withColumn("w_a", F.coalesce("w_a", F.lit(0))).withColumn("w_u", F.coalesce("w_u", F.lit(0)))
    d = running_sum(d, ["kind", "k1", "k2", "k3"], [*STREAM_ORDER, "tie"], {
        "sa_f": F.col("fq") * F.col("w_a"), "su_f": F.col("fq") * F.col("w_u"),
        "sa_p": F.col("pq") * F.col("w_a"), "su_p": F.col("pq") * F.col("w_u")}, _stream_chunk(), busy=F.col("busy"))
    if "base_f" in stream.columns:
        d = d.withColumns({c: F.col(c) + F.col(f"base_{c[-1]}") for c in SUMS})
    return d


def fit_flags(d: DataFrame, per_day: bool = False) -> DataFrame:
    """Per line of :func:`stream_sums`: fits against the ``w_a`` orders, and against the ``w_u`` orders.

    The ``w_a`` test adds the order's own earlier lines (its own weight is 0 there); the
    ``w_u`` test counts them through the weight. Also returns ``fa`` (FEFO units of ``w_a``
    orders up to the line) and ``lost_a`` (units lost to expiry by then), which place a
    line's draw on its medicine's supply line.
    """
    chunk = _stream_chunk()
    # Of the rank-block rows only the reads (tie 1) are needed from here on.
    d = d.where((F.col("kind") != "k") | (F.col("tie") == 1))
    rows = d.where(~F.col("is_point")).select(
        "order_id", "line_no", "kind", "sa_f", "su_f", "sa_p", "su_p",
        "R", "r_b", "R_le", "own_f", "own_p", "own_pb", "own_pk", "pinned", "available_medicine",
        "usable", F.lit(None).cast("bigint").alias("la"), F.lit(None).cast("bigint").alias("lu"))
    if per_day:
        # Units lost to expiry by day d: the running maximum, over expiry points up to d,
        # of (stock ranked up to the point's level) - (pinned units on those ranks before
        # the point) - (FEFO units before the point).
        pm = d.where(F.col("is_point") & (F.col("kind") == "m")).select(
            F.col("k1").alias("medicine_id"), "day_at", "R_level", "busy",
            F.col("sa_f").alias("pf_a"), F.col("su_f").alias("pf_u"))
        pk = (d.where(F.col("is_point") & (F.col("kind") == "k"))
              .groupBy(F.col("k1").alias("medicine_id"), "day_at")
              .agg(F.sum("sa_p").alias("pk_a"), F.sum("su_p").alias("pk_u")))
        gains = (pm.join(pk, ["medicine_id", "day_at"], "left")
                 .withColumn("pk_a", F.coalesce("pk_a", F.lit(0)))
                 .withColumn("pk_u", F.coalesce("pk_u", F.lit(0)))
                 .select("medicine_id", "day_at", F.lit(POINT_TIME).cast("timestamp_ntz").alias("seq_at"),
                         F.lit(-1).cast("bigint").alias("order_id"), F.lit(-1).alias("line_no"),
                         (F.col("R_level") - F.col("pk_a") - F.col("pf_a")).alias("g_a"),
                         (F.col("R_level") - F.col("pk_u") - F.col("pf_u")).alias("g_u"), "busy"))
        ops = d.where(~F.col("is_point") & (F.col("kind") == "m")).select(
            F.col("k1").alias("medicine_id"), "day_at", "seq_at", "order_id", "line_no",
            F.lit(None).cast("bigint").alias("g_a"), F.lit(None).cast("bigint").alias("g_u"), "busy")
        lost = running_sum(ops.unionByName(gains), ["medicine_id"], STREAM_ORDER,
                           {"la": F.col("g_a"), "lu": F.col("g_u")}, chunk, how="max", busy=F.col("busy"))
        lost = lost.where(F.col("order_id") >= 0).select(
            "order_id", "line_no", F.lit("l").alias("kind"),
            *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns
              if c not in ("order_id", "line_no", "kind", "la", "lu")],
            F.greatest(F.lit(0), F.coalesce("la", F.lit(0))).cast("bigint").alias("la"),
            F.greatest(F.lit(0), F.coalesce("lu", F.lit(0))).cast("bigint").alias("lu"))
        rows = rows.unionByName(lost.select(*rows.columns))

    def pick(kind, c):
        return F.max(F.when(F.col("kind") == kind, F.col(c)))

    g = (rows.repartition("order_id").groupBy("order_id", "line_no")
         .agg(pick("m", "sa_f").alias("fa"), pick("m", "su_f").alias("fu"),
              pick("m", "sa_p").alias("pa"), pick("m", "su_p").alias("pu"),
              pick("b", "sa_p").alias("pba"), pick("b", "su_p").alias("pbu"),
              F.sum(F.when(F.col("kind") == "k", F.col("sa_p"))).alias("pka"),
              F.sum(F.when(F.col("kind") == "k", F.col("su_p"))).alias("pku"),
              F.coalesce(F.max("la"), F.lit(0)).alias("lost_a"),
              F.coalesce(F.max("lu"), F.lit(0)).alias("lost_u"),
              *[F.max(c).alias(c) for c in ("R", "r_b", "R_le", "own_f", "own_p", "own_pb",
                                            "own_pk")],
              *[F.bool_or(c).alias(c) for c in ("pinned", "available_medicine", "usable")]))
    own_f, own_p = F.col("own_f"), F.col("own_p")
    own_pb, own_pk = F.coalesce("own_pb", F.lit(0)), F.coalesce("own_pk", F.lit(0))
    la, lu = F.col("lost_a"), F.col("lost_u")
    fefo_a = F.col("fa") + own_f + la + F.col("pa") + own_p <= F.col("R")
    fefo_u = F.col("fu") + lu + F.col("pu") <= F.col("R")
    pin_a = ((F.col("pba") + own_pb <= F.col("r_b"))
             & (F.col("fa") + own_f + la + F.col("pka") + own_pk <= F.col("R_le")))
    pin_u = (F.col("pbu") <= F.col("r_b")) & (F.col("fu") + lu + F.col("pku") <= F.col("R_le"))
    usable = F.col("usable")
    return g.select(
        "order_id", "line_no", "available_medicine", "pinned", "fa", "lost_a",
        (usable & F.coalesce(F.when(F.col("pinned"), pin_a).otherwise(fefo_a), F.lit(False))).alias("fit_a"),
        (usable & F.coalesce(F.when(F.col("pinned"), pin_u).otherwise(fefo_u), F.lit(False))).alias("fit_u"))


@dataclass
class Admission:
    """Decisions and the facts posting needs: order headers, prepared lines, the supply,
    and per line the placement of its draw against the final accepted set."""

    decisions: DataFrame
    heads: DataFrame
    lines: DataFrame
    supply: DataFrame
    placements: DataFrame


def admit(spark: SparkSession, orders: DataFrame, medicines: DataFrame, batches: DataFrame,
          staff: DataFrame, as_of=None, sequence: str = "ordered_at") -> Admission:
    """Decide every distinct order.

    With ``as_of`` every order is judged on that day; with ``as_of=None`` each order is
    judged on the UTC date of its ``sequence`` timestamp. ``decisions`` has order_id,
    status (accepted or rejected) and reason.
    """
    per_day = as_of is None
    started = time.monotonic()
    heads, lines, sup, points = prepare(orders, medicines, batches, staff, as_of, sequence)
    lines = stage(_own_sums(lines), "admission-lines")
    heads = stage(heads, "admission-orders")

    usable_line = F.col("available_medicine") & F.col("pin_ok")
    unusable = lines.where(~usable_line).select("order_id").distinct()
    status = (heads.join(unusable.withColumn("_bad", F.lit(True)), "order_id", "left")
              .select("order_id", F.when(F.col("empty_cart") | F.col("bad_quantity")
                                         | F.col("_bad").isNotNull() | ~F.col("user_known"),
                                         F.lit(REJECTED)).otherwise(F.lit(UNDECIDED)).alias("status")))
    status = stage(status, "admission-status")
    candidates = status.where(F.col("status") == UNDECIDED).select("order_id")
    # At most one medicine for every BUSY_LINES lines, so this list is small whatever the feed's size.
    busy = F.broadcast(lines.groupBy("medicine_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY_LINES)
                       .select("medicine_id", F.lit(True).alias("busy")))
    cand_stream = stage(demand_stream(lines.join(candidates.hint("merge"), "order_id", "left_semi"), points)
                        .join(busy, "medicine_id", "left"), "admission-stream")

    rounds, stream_columns, staged_stream = 0, cand_stream.columns, cand_stream
    undecided = status.where(F.col("status") == UNDECIDED).count()
    log.info("admission prepared: %d candidates, %.1fs", undecided, time.monotonic() - started)
    # Lists of orders grow with the feed, so no join here collects one for a broadcast.
    while undecided > 0:
        rounds += 1
        weights = status.select(
            "order_id", (F.col("status") == ACCEPTED).cast("int").alias("w_a"),
            (F.col("status") != REJECTED).cast("int").alias("w_u"))
        # What stays are the orders to judge and those accepted last, with their sums so far.
        held = cand_stream.where(~F.col("is_point"))
        if rounds == 1:  # all of them are undecided
            held = held.withColumns({"w_a": F.lit(0), "w_u": F.lit(1)})
        else:  # accepted orders only add to the sums, so their lines travel without facts
            held = held.join(weights.hint("merge"), "order_id").where(F.col("w_u") == 1).withColumns(
                {c: F.when(F.col("w_a") == 0, F.col(c)) for c in LINE_FACTS})
        if per_day:
            # Expiry points matter only for medicines that still have an undecided order.
            active = (cand_stream.where((F.col("kind") == "m") & ~F.col("is_point")).select("order_id", "medicine_id")
                      .join(status.where(F.col("status") == UNDECIDED).select("order_id").hint("merge"), "order_id", "left_semi")
                      .select("medicine_id").distinct())
            held = held.unionByName(cand_stream.where("is_point").join(active.hint("merge"), "medicine_id", "left_semi"),
                                    allowMissingColumns=True)
        judged = F.col("is_point") | ((F.col("w_u") == 1) & (F.col("w_a") == 0))
        sums = stage(stream_sums(held).where(judged).select(*stream_columns, *SUMS), f"admission-sums-{rounds}")
        drop_staged(staged_stream)
        staged_stream = sums
        fits = fit_flags(sums, per_day)
        verdict = fits.groupBy("order_id").agg(F.bool_and("fit_a").alias("ok_a"),
                                               F.bool_and("fit_u").alias("ok_u"))
        progress = Observation(f"admission-round-{rounds}")
        previous = status
        status = (status.join(verdict.hint("merge"), "order_id", "left")
                  .select("order_id", F.when(F.col("status") != UNDECIDED, F.col("status"))
                          .when(~F.col("ok_a"), F.lit(REJECTED))
                          .when(F.col("ok_u"), F.lit(ACCEPTED))
                          .otherwise(F.lit(UNDECIDED)).alias("status"))
                  .observe(progress, F.count(F.when(F.col("status") == UNDECIDED, 1)).alias("n")))
        started = time.monotonic()
        status = stage(status, f"admission-status-{rounds}")
        drop_staged(previous)
        cand_stream = sums.select(*stream_columns, F.col("sa_f").alias("base_f"), F.col("sa_p").alias("base_p"))
        before, undecided = undecided, progress.get["n"]
        if undecided == before:
            raise AdmissionDidNotSettle(f"round {rounds} settled none of {undecided} orders")
        log.info("admission round %d: %d undecided, %.1fs", rounds, undecided,
                 time.monotonic() - started)

    started = time.monotonic()
    weights = status.select("order_id", (F.col("status") == ACCEPTED).cast("int").alias("w_a"),
                            F.lit(0).alias("w_u"))
    sums = stream_sums(demand_stream(lines, points).join(busy, "medicine_id", "left")
                       .join(weights.hint("merge"), "order_id", "left"))
    if per_day:  # the fit test then reads the sums several times
        sums = stage(sums, "admission-sums")
    final = stage(fit_flags(sums, per_day), "admission-final")
    decisions = stage(_with_reasons(status, heads, lines, final), "admission-decisions")
    log.info("admission reasons: %.1fs", time.monotonic() - started)
    return Admission(decisions, heads, lines, sup, final)


def _with_reasons(status: DataFrame, heads: DataFrame, lines: DataFrame, fits: DataFrame) -> DataFrame:
    """Reason for each rejected order, judged against the final accepted set."""
    # Lines without a medicine have no running sums, so this reason comes from the lines.
    unavailable = lines.where(~F.col("available_medicine")).select(
        "order_id", "line_no", F.lit("medicine_unavailable").alias("line_reason"))
    short = fits.where(~F.col("fit_a") & F.col("available_medicine")).select(
        "order_id", "line_no", F.lit("insufficient_stock"))
    first_fail = (unavailable.union(short).groupBy("order_id")
                  .agg(F.min_by("line_reason", "line_no").alias("line_reason")))
    return (status.join(heads.select("order_id", "empty_cart", "bad_quantity", "user_known"), "order_id")
            .join(first_fail, "order_id", "left")
            .select("order_id", "status",
                    F.when(F.col("status") == ACCEPTED, F.lit(None).cast("string"))
                    .when(F.col("empty_cart"), F.lit("empty_cart"))
                    .when(F.col("bad_quantity"), F.lit("invalid_quantity"))
                    .when(F.col("line_reason").isNotNull(), F.col("line_reason"))
                    .when(~F.col("user_known"), F.lit("unknown_user"))
                    .otherwise(F.lit("insufficient_stock")).alias("reason")))


def admit_orders(spark: SparkSession, orders: DataFrame, medicines: DataFrame, batches: DataFrame,
                 staff: DataFrame, as_of) -> DataFrame:
    """Accepted or rejected, with a reason, for every distinct order; nothing is written."""
    with small_broadcasts(spark):
        return admit(spark, orders, medicines, batches, staff, as_of).decisions
