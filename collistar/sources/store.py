"""Stored tables that change together: Parquet parts, and snapshots that list them.

A table is a set of folders with Parquet files. A table with an id column is cut
into parts by ranges of that id, so that a change rewrites only the ranges that it
touches. A snapshot is a small JSON file that names the folders of all tables. A
change writes new folders first and then one new snapshot, so readers see all of it
or nothing, a change that stopped can be made again, and whoever reads an earlier
snapshot still gets its rows.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collistar.sources.tables import COMPRESSION, _fs, shared_keys

# Width of a range of ids. A part should be large enough for a file of its own.
IDS_PER_PART = 4_000_000

WHOLE = "all"
RANGE = "id_range"
_NULL = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a value


class SnapshotConflict(RuntimeError):
    """Another change was published first."""


class Snapshot:
    """All tables as they stood after one change, and ``notes``, small values kept with them."""

    def __init__(self, store: Store, number: int, state: dict):
        self.store = store
        self.number = number
        self.state = state

    @property
    def notes(self) -> dict:
        return self.state["notes"]

    def has(self, name: str) -> bool:
        return name in self.state["tables"]

    def ranges(self, name: str) -> dict[str, list[str]]:
        """The folders of each part of ``name``."""
        return self.state["tables"][name]["parts"]

    def read(self, name: str, ranges: Iterable[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Rows of ``name``, or of some of its ranges only; ``schema`` also reads columns that were written beside its own."""
        table = self.state["tables"][name]
        schema = schema or T.StructType.fromJson(table["schema"])
        wanted = table["parts"] if ranges is None else [r for r in ranges if r in table["parts"]]
        folders = [f"{self.store.root}/{folder}" for r in wanted for folder in table["parts"][r]]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class Draft(Snapshot):
    """A change that nobody sees until it is published."""

    def write(self, name: str, df: DataFrame, by: str | None = None, in_order: bool = False) -> dict:
        """New folders with the rows of ``df``, by range; the table doesn't list them yet.

        With ``by`` the rows are also apart by that column, which isn't stored, and
        the result has the ranges of each of its values. Rows that belong together
        can so be listed one value after the other (:meth:`add`). ``in_order`` says that
        tasks read the rows in id order, so that they needn't be dealt out by range.
        Rows that :meth:`with_range` has marked are written as they come, so they must be
        sorted by ``by``, range and id; a second sort would hold them in memory twice.
        """
        table = self.state["tables"][name]
        folder = f"data/{name}/{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        levels = [*([by] if by else []), *([RANGE] if table["key"] else [])]
        if not levels:
            df.write.parquet(path, compression=COMPRESSION)
            self.store.written.add(folder)
            return {WHOLE: [folder]}
        if RANGE not in df.columns:
            df = self.with_range(name, df) if table["key"] else df
            dealt = df if in_order else df.hint("rebalance", *levels)
            df = dealt.sortWithinPartitions(*levels, *([table["key"]] if table["key"] else []))
        df.write.partitionBy(*levels).parquet(path, compression=COMPRESSION)
        outer = self._values(folder, levels[0])
        inner = {value: self._values(at, RANGE) if by and table["key"] else {WHOLE: at} for value, at in outer.items()}
        self.store.written.update(f for parts in inner.values() for f in parts.values())
        if by is None:
            return {value: [at] for value, at in outer.items()}
        return {value: {r: [f] for r, f in parts.items()} for value, parts in inner.items()}

    def read_written(self, written: dict[str, dict[str, list[str]]], schema: T.StructType) -> DataFrame:
        """The rows that :meth:`write` has just written apart by a column."""
        folders = [f"{self.store.root}/{folder}" for parts in written.values() for found in parts.values() for folder in found]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def _values(self, folder: str, column: str) -> dict[str, str]:
        """The folders that a partitioned write made for each value of ``column``."""
        fs, at = _fs(self.store.spark, f"{self.store.root}/{folder}")
        names = sorted(s.getPath().getName() for s in fs.listStatus(at))
        values = {n.split("=", 1)[1]: f"{folder}/{n}" for n in names if n.startswith(f"{column}=")}
        return {WHOLE if column == RANGE and value == _NULL else value: at for value, at in values.items()}

    def add(self, name: str, parts: dict[str, list[str]]) -> None:
        """Lists written folders with the others of ``name``."""
        for r, folders in parts.items():
            self.ranges(name)[r] = self.ranges(name).get(r, []) + folders

    def range_of(self, name: str):
        """The range of a row of ``name``; rows without an id share one."""
        return F.coalesce(self._range_number(name).cast("string"), F.lit(WHOLE))

    def _range_number(self, name: str):
        table = self.state["tables"][name]
        return F.floor(F.col(table["key"]) / F.lit(table["width"]))

    def with_range(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the number of each row's range as a last column, which grows with the id and isn't stored."""
        return df.withColumn(RANGE, self._range_number(name))

    def create(self, name: str, schema: T.StructType, key: str | None = None, width: int = IDS_PER_PART) -> None:
        """An empty table, cut by ranges of ``key`` if one is given; an existing one is emptied."""
        self.state["tables"][name] = {"schema": schema.jsonValue(), "key": key, "width": width, "parts": {}}

    def replace(self, name: str, df: DataFrame, key: str | None = None, width: int = IDS_PER_PART) -> None:
        """``df`` becomes all of ``name``."""
        self.create(name, df.schema, key, width)
        self.add(name, self.write(name, df))

    def append(self, name: str, df: DataFrame, in_order: bool = False) -> None:
        """Adds the rows of ``df``, in files of their own; ``in_order`` as in :meth:`write`."""
        self.add(name, self.write(name, df, in_order=in_order))

    def merge(self, name: str, df: DataFrame, gone: DataFrame | None = None) -> list[str]:
        """Rows of ``df`` take the place of those with the same id, and ids in ``gone`` disappear.

        Only ranges that hold such an id are read and written again; returns them.
        """
        key = self.state["tables"][name]["key"]
        ids = df.select(key) if gone is None else df.select(key).unionByName(gone.select(key))
        touched = [r[0] for r in ids.select(self.range_of(name)).distinct().collect()]  # one row per range at most
        stored = self.read(name, touched)
        kept = stored.join(shared_keys(stored, ids, key), key, "left_anti")
        self.rewrite(name, touched, kept.select(df.columns).unionByName(df))
        return touched

    def rewrite(self, name: str, ranges: Iterable[str], df: DataFrame) -> None:
        """``df`` becomes all that ``name`` has in ``ranges``."""
        written = self.write(name, df)
        for r in ranges:
            self.ranges(name).pop(r, None)
        self.ranges(name).update(written)

    def compact(self, name: str) -> list[str]:
        """Gives every range that lies in several folders one folder; returns these ranges."""
        scattered = [r for r, folders in self.ranges(name).items() if len(folders) > 1]
        if scattered:
            self.rewrite(name, scattered, self.read(name, scattered))
        return scattered

    def publish(self) -> Snapshot:
        """Makes the change visible; fails if another one was published since the draft was made."""
        store, number = self.store, self.number + 1
        fs, folder = _fs(store.spark, f"{store.root}/snapshots")
        fs.mkdirs(folder)
        _, hidden = _fs(store.spark, f"{store.root}/snapshots/_{uuid.uuid4().hex}")
        out = fs.create(hidden)
        out.write(json.dumps(self.state).encode())
        out.close()
        _, final = _fs(store.spark, f"{store.root}/snapshots/{number}.json")
        if fs.exists(final) or not fs.rename(hidden, final):
            raise SnapshotConflict(f"snapshot {number} of {store.root} was published by another change")
        return store.snapshot(number)


class Store:
    """A folder of tables that change together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: set[str] = set()  # folders that this object made

    def snapshot_numbers(self) -> list[int]:
        fs, folder = _fs(self.spark, f"{self.root}/snapshots")
        if not fs.exists(folder):
            return []
        names = (s.getPath().getName() for s in fs.listStatus(folder))
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def snapshot(self, number: int | None = None) -> Snapshot:
        """The newest snapshot, or an earlier one; number 0 is the store without tables."""
        if number is None:
            number = max(self.snapshot_numbers(), default=0)
        if number == 0:
            return Snapshot(self, 0, {"tables": {}, "notes": {}})
        fs, path = _fs(self.spark, f"{self.root}/snapshots/{number}.json")
        stream = fs.open(path)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Snapshot(self, number, json.loads(text))

    def draft(self) -> Draft:
        now = self.snapshot()
        return Draft(self, now.number, copy.deepcopy(now.state))

    def remove_unneeded(self, *readers: Snapshot) -> list[str]:
        """Removes folders that neither the newest snapshot nor one of ``readers`` names; returns them.

        Only folders that this object has made are removed.
        """
        needed = {
            folder
            for snapshot in (self.snapshot(), *readers)
            for table in snapshot.state["tables"].values()
            for folders in table["parts"].values()
            for folder in folders
        }
        removed = []
        for made in sorted(self.written - needed):
            fs, path = _fs(self.spark, f"{self.root}/{made}")
            if fs.delete(path, True):
                removed.append(made)
        self.written -= set(removed)
        return removed
