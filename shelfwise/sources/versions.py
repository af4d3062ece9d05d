"""A shop's tables as numbered versions, so that all changes of a run show at once.

A shop folder holds one small manifest per version, ``versions/<number>.json``, and the
data it names. A manifest lists, per table, the folders whose rows make up the table. A run
writes its data first (:func:`write`) and the manifest last (:func:`publish`): readers see
all of a run or nothing, and data of a run that stopped half way is never read. Tables that
only grow get one more folder a run, so posting a sale does not copy the ledger; when a
table has gathered :data:`MOST_PARTS` folders, they are written as one.

Manifests also keep the greatest id each table ever gave out, so ids of deleted rows are
not used again, and free notes by which repeated runs find where to go on.

A shop has one writer at a time; a second one that publishes the same number fails.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import file_system
from shelfwise.sources.tables import (ALL_SCHEMAS, ID_COLUMNS, OUTCOME_KEYS, OUTCOME_SCHEMAS, OUTCOMES_OF, Tables,
                                      table_path)

MOST_PARTS = 64

#: Outcomes that name new ids, also of rows that a later request of the same run deleted.
NEW_IDS = {"staff_outcomes": ("staff", "user_id", "action = 'add'"),
           "medicine_outcomes": ("medicines", "medicine_id", "action = 'add'"),
           "batch_outcomes": ("medicine_batches", "batch_id", "status = 'applied'")}


#: Tables whose new rows are written in order of a column, so that a look-up by it reads little.
LOOKED_UP_BY = {"bills": "bill_id", "bill_items": "bill_id"}


class VersionTaken(RuntimeError):
    """Another run has published this version of the shop first."""


@dataclass(frozen=True)
class Version:
    """One state of a shop: the folders of each table, the greatest ids given out, and notes."""

    shop: str
    number: int
    parts: dict[str, list[str]]
    last_ids: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def tables(self, spark: SparkSession) -> Tables:
        return Tables(spark, None, parts=self.parts, last_ids=self.last_ids)


def newest(spark: SparkSession, shop: str) -> Version | None:
    """The newest published version, or None if the folder is not a shop folder."""
    fs, folder = file_system(spark, f"{shop}/versions")
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    names = [n for n in names if n.endswith(".json") and not n.startswith(".")]
    if not names:
        return None
    _, path = file_system(spark, f"{shop}/versions/{max(names)}")
    stream = fs.open(path)
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def open_shop(spark: SparkSession, source: str, shop: str) -> Version:
    """The newest version of ``shop``; a new shop starts with the tables of ``source``.

    ``source`` may be a plain folder of tables or another shop. Its data is read in place.
    """
    found = newest(spark, shop)
    if found:
        return found
    origin = newest(spark, source)
    if origin:
        return replace(origin, shop=shop, number=0, notes={})
    return Version(shop, 0, {name: [table_path(source, name)] for name in ALL_SCHEMAS if name not in OUTCOME_SCHEMAS})


def write(spark: SparkSession, base: Version, replaced: dict[str, DataFrame] | None = None,
          added: dict[str, DataFrame] | None = None, folders: dict[str, str] | None = None,
          last_ids: dict[str, int] | None = None, notes: dict | None = None) -> Version:
    """``base`` with some tables replaced and rows added to others; nobody sees it before :func:`publish`.

    ``folders`` adds data that is already written; ``last_ids`` gives the greatest ids of
    changed tables where the caller knows them. Versions can be written on top of each other
    and published together.
    """
    run = f"{base.shop}/data/{uuid.uuid4().hex[:12]}"
    parts, known, new = dict(base.parts), {**base.last_ids, **(last_ids or {})}, dict(folders or {})
    for name, df in [*(replaced or {}).items(), *(added or {}).items()]:
        df = df.select(*ALL_SCHEMAS[name].fieldNames())
        if name in LOOKED_UP_BY:
            df = df.repartitionByRange(LOOKED_UP_BY[name]).sortWithinPartitions(LOOKED_UP_BY[name])
        df.write.parquet(f"{run}/{name}")
        new[name] = f"{run}/{name}"
    before = base.tables(spark)
    for name in new.keys() & ID_COLUMNS.keys() - (last_ids or {}).keys():
        known[name] = max(before.last_id(name), _greatest(spark, new[name], name, ID_COLUMNS[name]))
    for name in new.keys() & NEW_IDS.keys():
        table, column, given = NEW_IDS[name]
        known[table] = max(known.get(table) or before.last_id(table), _greatest(spark, new[name], name, column, given))
    for name, folder in new.items():
        parts[name] = [folder] if name in (replaced or {}) else [*parts.get(name, []), folder]
        if len(parts[name]) > MOST_PARTS:
            _read(spark, parts[name], name).write.parquet(f"{run}/{name}-whole")
            parts[name] = [f"{run}/{name}-whole"]
    return replace(base, parts=parts, last_ids=known, notes={**base.notes, **(notes or {})})


def publish(spark: SparkSession, version: Version) -> Version:
    """Make a written version the newest one, all tables at once."""
    version = replace(version, number=version.number + 1)
    fs, target = file_system(spark, f"{version.shop}/versions/{version.number:08d}.json")
    _, draft = file_system(spark, f"{version.shop}/versions/.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(asdict(version)).encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise VersionTaken(f"version {version.number} of {version.shop} exists already")
    return version


def pending(t: Tables, feed: str) -> DataFrame:
    """The requests of a feed that have no recorded outcome yet."""
    outcomes, key = OUTCOMES_OF[feed], OUTCOME_KEYS[feed]
    if outcomes not in t.parts:
        return t[feed]
    return t[feed].join(t[outcomes].select(key), key, "left_anti")


def load(spark: SparkSession, root: str) -> Tables:
    """The tables under ``root``: a plain folder of tables, or a shop folder's newest version."""
    version = newest(spark, root)
    return version.tables(spark) if version else Tables(spark, root)


def stored_paths(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Where the data of each stored table lies, for checks that read files as they are."""
    version = newest(spark, root)
    return {name: version.parts[name] if version else [table_path(root, name)] for name in ID_COLUMNS}


def _read(spark: SparkSession, parts: list[str], name: str) -> DataFrame:
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(*parts)


def _greatest(spark: SparkSession, folder: str, name: str, column: str, where: str = "true") -> int:
    return _read(spark, [folder], name).where(where).agg(F.max(column)).first()[0] or 0
