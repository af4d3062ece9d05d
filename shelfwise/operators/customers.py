"""Customers recognised across bills by the contact details they left.

The shop keeps no customer table: a bill carries a name, an email and a phone as typed in.
Bills that share an email or a phone belong to one customer, also through other bills, so
customers are the connected groups of contact details. Only distinct pairs of email and
phone enter that search, not bills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import MONEY, WALK_IN, as_date, money
from shelfwise.operators.components import connected_components
from shelfwise.session import stage

CONTACTS = ("customer_name", "customer_email", "customer_phone")
PHONE_DIGITS = 10


def _filled(c: str) -> Column:
    """The text in lower case without outer spaces; null when nothing is left."""
    text = F.lower(F.trim(c))
    return F.when(text != "", text)


def _digits(c: str) -> Column:
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(digits != "", F.right(digits, F.lit(PHONE_DIGITS)))


def with_customer(bills: DataFrame) -> DataFrame:
    """``bills`` with a ``customer`` key: equal keys mean the same customer.

    Bills without an email and a phone go by their name; without a name, they are walk-ins.
    """
    marked = bills.withColumns({"_email": F.concat(F.lit("email "), _filled("customer_email")),
                                "_phone": F.concat(F.lit("phone "), _digits("customer_phone"))})
    pairs = marked.where("_email IS NOT NULL AND _phone IS NOT NULL").select(F.col("_email").alias("a"), F.col("_phone").alias("b"))
    groups = stage(connected_components(pairs.distinct()).select(F.col("node").alias("_node"), "component"), "contacts")
    # Only bills with a contact take part in the join; the many walk-ins need no lookup.
    known = marked.withColumn("_node", F.coalesce("_email", "_phone")).where("_node IS NOT NULL")
    known = known.join(groups, "_node", "left").withColumn("customer", F.coalesce("component", "_node"))
    name = F.concat(F.lit("name "), F.coalesce(_filled("customer_name"), F.lit(WALK_IN.lower())))
    others = marked.where("_email IS NULL AND _phone IS NULL").withColumn("customer", name)
    return known.select(*bills.columns, "customer").union(others.select(*bills.columns, "customer"))


def _summary(keyed: DataFrame) -> DataFrame:
    latest = F.struct("created_at", "bill_id")
    present = {"customer_name": _filled("customer_name"), "customer_email": _filled("customer_email"),
               "customer_phone": _digits("customer_phone")}
    return keyed.groupBy("customer").agg(
        F.min("bill_id").alias("first_bill_id"),
        *[F.max_by(c, F.when(given.isNotNull(), latest)).alias(c) for c, given in present.items()],
        F.count(F.lit(1)).alias("bills"), F.sum(money("total_amount")).cast(MONEY).alias("spend"),
        F.max("created_at").alias("last_visit"))


def customer_history(bills: DataFrame) -> DataFrame:
    """One row per customer: first bill, latest contact details, number of bills, spend and last visit."""
    return _summary(with_customer(bills)).drop("customer")


def forget_customers(bills: DataFrame, before) -> tuple[DataFrame, DataFrame]:
    """The bills without the contact details of customers who last came before the day ``before``.

    The second result has one row per bill that changes, with its customer's first bill and
    last visit as they were.
    """
    keyed = with_customer(bills)
    gone = (_summary(keyed).where(F.to_date("last_visit") < as_date(before))
            .select("customer", F.lit(True).alias("_gone"), F.col("first_bill_id").alias("_first"), F.col("last_visit").alias("_last")))
    marked = keyed.join(gone, "customer", "left")
    cleaned = marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in CONTACTS else F.col(c)
                              for c in bills.columns])
    changed = marked.where(F.col("_gone") & F.coalesce(*CONTACTS).isNotNull())
    return cleaned, changed.select("bill_id", F.col("_first").alias("first_bill_id"), F.col("_last").alias("last_visit"))
