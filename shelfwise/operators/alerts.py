"""Expiry alerts and batch status colours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, iso_date

ALERT_COLUMNS = ["batch_id", "medicine_id", "name", "strength", "quantity_available",
                 "expiry_date", "days_left"]


def _dated_batches(batches: DataFrame, medicines: DataFrame, as_of) -> DataFrame:
    b = (batches.where(F.col("quantity_available") > 0)
         .select("batch_id", "medicine_id", "quantity_available",
                 iso_date("expiry_date").alias("expiry_date"))
         .where(F.col("expiry_date").isNotNull()))
    return (b.join(medicines.select("medicine_id", "name", "strength"), "medicine_id")
            .withColumn("days_left", F.datediff("expiry_date", as_date(as_of)).cast("int")))


def expiring_batches(batches: DataFrame, medicines: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Non-empty batches expiring from ``as_of`` to ``as_of + days``, both inclusive."""
    return (_dated_batches(batches, medicines, as_of)
            .where(F.col("days_left").between(0, days))
            .select(*ALERT_COLUMNS))


def expired_batches(batches: DataFrame, medicines: DataFrame, as_of) -> DataFrame:
    """Non-empty batches whose expiry is strictly before ``as_of``."""
    return (_dated_batches(batches, medicines, as_of)
            .where(F.col("days_left") < 0)
            .select(*ALERT_COLUMNS))


def expiry_urgency(alerts: DataFrame) -> DataFrame:
    """Adds ``label`` and ``severity`` from ``days_left``."""
    d = F.col("days_left")
    label = (F.when(d < 0, F.lit("Expired"))
             .when(d == 0, F.lit("Expires Today"))
             .otherwise(F.concat(d.cast("string"), F.lit(" Days Left"))))
    severity = (F.when(d <= 5, F.lit("red"))
                .when(d <= 30, F.lit("orange"))
                .otherwise(F.lit("normal")))
    return alerts.withColumn("label", label).withColumn("severity", severity)


def all_expiry_alerts(batches: DataFrame, medicines: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Expiring and expired batches in one list, with urgency label and severity.

    Both halves come from one scan and one join; the alert type is a column, not a union.
    """
    rows = (_dated_batches(batches, medicines, as_of)
            .where(F.col("days_left") <= days)
            .withColumn("alert_type", F.when(F.col("days_left") < 0, F.lit("expired"))
                        .otherwise(F.lit("expiring"))))
    return expiry_urgency(rows).select(*ALERT_COLUMNS, "alert_type", "label", "severity")


def batch_status(batches: DataFrame, as_of, soon_days: int = 90) -> DataFrame:
    """Red when empty, invalid or expired; orange when expiring within ``soon_days``; else normal."""
    exp = iso_date("expiry_date")
    day = as_date(as_of)
    status = (F.when((F.col("quantity_available") <= 0) | exp.isNull() | (exp < day), F.lit("red"))
              .when(exp <= F.date_add(day, soon_days), F.lit("orange"))
              .otherwise(F.lit("normal")))
    return batches.select("batch_id", status.alias("status"))


# Reference SQL (DuckDB, tables as views) used by the tests; ``{as_of}``/``{days}`` are filled in.
_DATED_SQL = """
WITH b AS (SELECT batch_id, medicine_id, quantity_available,
                  CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN try_cast(expiry_date AS DATE) END AS expiry_date
           FROM medicine_batches WHERE quantity_available > 0),
d AS (SELECT b.batch_id, b.medicine_id, m.name, m.strength, b.quantity_available, b.expiry_date,
             CAST(b.expiry_date - DATE '{as_of}' AS INTEGER) AS days_left
      FROM b JOIN medicines m USING (medicine_id) WHERE b.expiry_date IS NOT NULL)
"""

EXPIRING_BATCHES_SQL = _DATED_SQL + "SELECT * FROM d WHERE days_left BETWEEN 0 AND {days}"

EXPIRED_BATCHES_SQL = _DATED_SQL + "SELECT * FROM d WHERE days_left < 0"

ALL_EXPIRY_ALERTS_SQL = _DATED_SQL + """
SELECT *, CASE WHEN days_left < 0 THEN 'expired' ELSE 'expiring' END AS alert_type,
       CASE WHEN days_left < 0 THEN 'Expired' WHEN days_left = 0 THEN 'Expires Today'
            ELSE CAST(days_left AS VARCHAR) || ' Days Left' END AS label,
       CASE WHEN days_left <= 5 THEN 'red' WHEN days_left <= 30 THEN 'orange' ELSE 'normal' END AS severity
FROM d WHERE days_left <= {days}
"""

BATCH_STATUS_SQL = """
WITH b AS (SELECT batch_id, quantity_available,
                  CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN try_cast(expiry_date AS DATE) END AS exp FROM medicine_batches)
SELECT batch_id,
       CASE WHEN quantity_available <= 0 OR exp IS NULL OR exp < DATE '{as_of}' THEN 'red'
            WHEN exp <= DATE '{as_of}' + INTERVAL 90 DAY THEN 'orange' ELSE 'normal' END AS status
FROM b
"""
