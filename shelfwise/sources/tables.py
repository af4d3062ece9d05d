"""Scans of the stored tables and request feeds under fixed schemas.

The stored form keeps what the shop's database holds: money as floating point, batch
dates as text, flags as integers. Reading with an explicit schema means nothing is
inferred, older files that lack a column (bills before ``customer_phone`` existed) read
it as null, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Stored tables, column order as the shop's database declares them.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "staff": _schema(("user_id", L), ("name", S), ("username", S), ("role", S),
                     ("is_active", L), ("created_at", TS)),
    "medicines": _schema(("medicine_id", L), ("name", S), ("strength", S), ("category", S),
                         ("manufacturer", S), ("reorder_level", L), ("is_active", L),
                         ("created_at", TS)),
    "medicine_batches": _schema(("batch_id", L), ("medicine_id", L), ("batch_no", S),
                                ("quantity_available", L), ("date_of_adding", S),
                                ("expiry_date", S), ("unit_price", D), ("supplier", S),
                                ("created_at", TS)),
    "bills": _schema(("bill_id", L), ("bill_no", S), ("customer_name", S),
                     ("customer_email", S), ("subtotal", D), ("discount", D),
                     ("total_amount", D), ("payment_method", S), ("created_by", L),
                     ("created_at", TS), ("customer_phone", S)),
    "bill_items": _schema(("bill_item_id", L), ("bill_id", L), ("medicine_id", L),
                          ("batch_id", L), ("quantity", L), ("unit_price", D),
                          ("line_total", D)),
    "stock_movements": _schema(("movement_id", L), ("medicine_id", L), ("batch_id", L),
                               ("movement_type", S), ("quantity_change", L),
                               ("reference_id", L), ("notes", S), ("created_by", L),
                               ("created_at", TS)),
}

ORDER_LINE = T.StructType([T.StructField("medicine_id", L), T.StructField("quantity", L),
                           T.StructField("batch_id", L)])

# Request feeds.
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "order_requests": T.StructType([
        T.StructField("order_id", L), T.StructField("received_at", TS),
        T.StructField("ordered_at", TS), T.StructField("customer_name", S),
        T.StructField("customer_email", S), T.StructField("customer_phone", S),
        T.StructField("created_by", L), T.StructField("discount", D),
        T.StructField("payment_method", S), T.StructField("lines", T.ArrayType(ORDER_LINE)),
    ]),
    "batch_requests": _schema(("request_seq", L), ("requested_at", TS), ("batch_id", L),
                              ("medicine_id", L), ("date_of_adding", S), ("expiry_date", S),
                              ("quantity_available", L), ("unit_price", D), ("supplier", S),
                              ("created_by", L)),
    "medicine_requests": _schema(("request_seq", L), ("requested_at", TS), ("action", S),
                                 ("medicine_id", L), ("name", S), ("strength", S),
                                 ("category", S), ("manufacturer", S), ("reorder_level", L),
                                 ("is_active", L)),
    "staff_requests": _schema(("request_seq", L), ("requested_at", TS), ("action", S),
                              ("user_id", L), ("name", S), ("username", S), ("role", S)),
}

# What became of each request; kept by shops that record their runs.
MONEY = T.DecimalType(18, 2)
OUTCOME_SCHEMAS: dict[str, T.StructType] = {
    "staff_outcomes": _schema(("request_seq", L), ("action", S), ("status", S), ("user_id", L)),
    "medicine_outcomes": _schema(("request_seq", L), ("action", S), ("status", S), ("medicine_id", L)),
    "batch_outcomes": _schema(("request_seq", L), ("status", S), ("reason", S), ("batch_id", L),
                              ("quantity_change", L)),
    "order_outcomes": _schema(("order_id", L), ("status", S), ("reason", S), ("subtotal", MONEY),
                              ("discount", MONEY), ("total_amount", MONEY)),
}
OUTCOMES_OF = {"staff_requests": "staff_outcomes", "medicine_requests": "medicine_outcomes",
               "batch_requests": "batch_outcomes", "order_requests": "order_outcomes"}
OUTCOME_KEYS = {"staff_requests": "request_seq", "medicine_requests": "request_seq",
                "batch_requests": "request_seq", "order_requests": "order_id"}

ALL_SCHEMAS = {**STORED_SCHEMAS, **REQUEST_SCHEMAS, **OUTCOME_SCHEMAS}

ID_COLUMNS = {"staff": "user_id", "medicines": "medicine_id", "medicine_batches": "batch_id",
              "bills": "bill_id", "bill_items": "bill_item_id", "stock_movements": "movement_id"}

# Columns the shop's database declares NOT NULL, per stored table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "staff": ["user_id", "name", "username", "role", "is_active", "created_at"],
    "medicines": ["medicine_id", "name", "reorder_level", "is_active", "created_at"],
    "medicine_batches": ["batch_id", "medicine_id", "batch_no", "quantity_available",
                         "date_of_adding", "expiry_date", "unit_price", "created_at"],
    "bills": ["bill_id", "bill_no", "subtotal", "discount", "total_amount",
              "payment_method", "created_at"],
    "bill_items": ["bill_item_id", "bill_id", "medicine_id", "batch_id", "quantity",
                   "unit_price", "line_total"],
    "stock_movements": ["movement_id", "medicine_id", "movement_type", "quantity_change",
                        "created_at"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass
class Tables:
    """The stored tables of one shop as DataFrames, read lazily from a root folder.

    ``parts`` names the folders of tables that do not lie in the root folder under their
    own name. Any table may be replaced by passing a DataFrame, which is how jobs chain new
    table versions and how tests feed small hand-built tables.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self.parts and self.root is None:
            raise KeyError(f"no table {name!r} given and no root folder to read it from")
        paths = self.parts.get(name) or [table_path(self.root, name)]
        df = self.spark.read.schema(ALL_SCHEMAS[name]).parquet(*paths)
        self.overrides[name] = df
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def replace(self, **tables: DataFrame) -> "Tables":
        """A bundle with some tables swapped for new versions."""
        return Tables(self.spark, self.root, {**self.overrides, **tables}, self.parts,
                      {k: v for k, v in self.last_ids.items() if k not in tables})

    def last_id(self, name: str) -> int:
        """The greatest id the table ever gave out as far as known; 0 if it never had a row."""
        if name not in self.last_ids:
            self.last_ids[name] = self[name].agg(F.max(ID_COLUMNS[name])).first()[0] or 0
        return self.last_ids[name]
