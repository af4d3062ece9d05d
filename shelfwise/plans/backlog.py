"""Working off a shop's waiting requests, feed by feed, each on what the one before left.

Each step takes a version of the shop and gives the next one, with the outcome of every
request recorded. A request that already has an outcome is not applied again. Nothing is
visible before the last version is published.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.plans import posting, requests
from shelfwise.session import small_broadcasts, stage, staging_scope
from shelfwise.sources.versions import Version, pending, write


def apply_staff(spark: SparkSession, shop: Version) -> Version:
    """Staff additions, toggles and deletions."""
    t = shop.tables(spark)
    tables, outcomes = requests.apply_staff_requests(t, pending(t, "staff_requests"))
    return write(spark, shop, tables, {"staff_outcomes": outcomes})


def apply_medicines(spark: SparkSession, shop: Version) -> Version:
    """Catalogue changes; batches and the ledger are rewritten only if a medicine was deleted."""
    t = shop.tables(spark)
    with staging_scope(spark), small_broadcasts(spark):
        tables, outcomes = requests.apply_medicine_requests(t, pending(t, "medicine_requests"))
        outcomes = stage(outcomes, "medicine-outcomes")
        if outcomes.where("status = 'deleted'").isEmpty():
            tables = {"medicines": tables["medicines"]}
        return write(spark, shop, tables, {"medicine_outcomes": outcomes})


def apply_batches(spark: SparkSession, shop: Version) -> Version:
    """Stock receipts and batch edits; the ledger gets their movements added."""
    t = shop.tables(spark)
    with staging_scope(spark), small_broadcasts(spark):
        tables, outcomes = requests.apply_batch_requests(t, pending(t, "batch_requests"))
        return write(spark, shop, {"medicine_batches": tables["medicine_batches"]},
                     {"stock_movements": tables["new_movements"], "batch_outcomes": outcomes})


def work_off(spark: SparkSession, shop: Version, as_of) -> Version:
    """All four feeds: staff, catalogue, batches, then sales as of ``as_of``."""
    for step in (apply_staff, apply_medicines, apply_batches):
        shop = step(spark, shop)
    return posting.post_pending(spark, shop, as_of)
