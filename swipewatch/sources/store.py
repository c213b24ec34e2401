"""Table storage with atomic multi-table commits.

Spark writes each table to its own folder under ``data/``. A transaction is then committed by writing one
small manifest under ``commits/`` that lists the active folders. A job that fails partway commits nothing,
and a rerun supersedes the earlier version without modifying files that readers may still be using.
This module never deletes data; :meth:`Store.unused_folders` lists what a retention policy may remove.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from swipewatch.session import map_concurrently
from swipewatch.sources.filesystem import list_names, write_text_atomically, read_text
from swipewatch.sources.layout import UNBUCKETED, Layout
from swipewatch.sources.scratch import resolve_output_folder, releasing_shuffles
from swipewatch.sources.screens import split_by_bloom_filter

# Tiered compaction: this many appends or upserts merge into one folder, this many of those merge again, and so on.
MERGE_FACTOR = 8

_IS_NEW = "_is_new"
_log = logging.getLogger(__name__)


class Store:
    """A snapshot of the tables and values in one folder, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = resolve_output_folder(spark, path)
        commits = [
            name
            for name in list_names(spark, f"{self.path}/commits")
            if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "entries": {}, "values": {}, "loads": []}
        if commits:
            self._manifest = json.loads(
                read_text(spark, f"{self.path}/commits/{commits[-1]}")
            )

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["entries"]

    def value(self, name: str, default: Any = None) -> Any:
        """Return a metadata value saved with :meth:`StoreTransaction.put`."""
        return self._manifest["values"].get(name, default)

    def has_applied(self, load_id: str) -> bool:
        """Return whether a transaction with this ``load_id`` has been committed."""
        return load_id in self._manifest["loads"]

    def folders(self, name: str) -> list[str]:
        """Return the active folders of a table or export, oldest first."""
        if name not in self:
            raise FileNotFoundError(f"nothing named {name!r} is saved in {self.path}")
        return [
            f"{self.path}/data/{folder}"
            for folder in self._manifest["entries"][name]["folders"]
        ]

    def unused_folders(self) -> list[str]:
        """Return folders superseded by later commits or left uncommitted by an interrupted job."""
        used = {
            folder
            for entry in self._manifest["entries"].values()
            for folder in entry["folders"]
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{folder}"
            for folder in list_names(self.spark, data_dir)
            if folder not in used
        ]

    def read(
        self, name: str, like: DataFrame | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist yet and ``like`` is given, return an empty DataFrame with that schema.

        If ``keys_of`` is given, a table with a :class:`Layout` may prune rows whose key is not in it.
        """
        if like is not None and name not in self:
            return like.limit(0)
        base, *deltas = self._scan(name, self.folders(name), keys_of)
        key = self._manifest["entries"][name]["key"]
        if not key or not deltas:
            return _merge_versions([base, *deltas], [])
        return (
            _drop_superseded_rows(base, _merge_versions(deltas, []), key)
            .unionByName(_merge_versions(deltas, key))
            .drop(_IS_NEW)
        )

    def save(
        self, name: str, rows: DataFrame, layout: Layout = UNBUCKETED
    ) -> DataFrame:
        """Overwrite one table and return the saved copy."""
        with self.change() as txn:
            txn.replace(name, rows, layout)
        return self.read(name)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by appends or upserts into a single folder."""
        self.save(name, self.read(name), self._layout(name))

    @contextmanager
    def change(self, load_id: str | None = None) -> Iterator[StoreTransaction]:
        """Open a transaction. Its staged writes run and commit atomically if the block exits without an error."""
        txn = StoreTransaction(self)
        yield txn
        with releasing_shuffles(self.spark):
            map_concurrently(self.spark, lambda write_fn: write_fn(), txn.writes)
        manifest = txn.manifest
        manifest["version"] += 1
        manifest["loads"] += [load_id] if load_id else []
        write_text_atomically(
            self.spark,
            f"{self.path}/commits/{manifest['version']:012d}.json",
            json.dumps(manifest),
        )
        self._manifest = manifest
        _log.info("published version %d of %s", manifest["version"], self.path)

    def _layout(self, name: str) -> Layout:
        return Layout(**self._manifest["entries"][name].get("layout", {}))

    def _scan(
        self, name: str, folders: Sequence[str], keys_of: DataFrame | None = None
    ) -> list[DataFrame]:
        entry = self._manifest["entries"][name]
        schema = StructType.fromJson(entry["schema"])
        if entry.get("marks_new"):
            schema.add(_IS_NEW, "boolean")
        return self._layout(name).read(self.spark.read.schema(schema), folders, keys_of)


class StoreTransaction:
    """The writes staged in one :meth:`Store.change` block, at most one per name."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.manifest = deepcopy(store._manifest)
        self.writes: list[Callable[[], None]] = []

    def put(self, name: str, value: Any) -> None:
        """Save a small JSON-serializable metadata value."""
        self.manifest["values"][name] = value

    def value(self, name: str) -> Any:
        """Return a metadata value, including this transaction's uncommitted changes."""
        return self.manifest["values"].get(name)

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Stage ``write_fn`` to write an artifact (e.g. a model or CSVs) to a new folder; see :meth:`Store.folders`."""
        self.manifest["entries"][name] = {"folders": [self._new_folder(name, write_fn)]}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = UNBUCKETED,
        n_gathered: int | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. Later appends and upserts use the same ``layout``.

        For ``n_gathered``, see :meth:`Layout.write`.
        """
        self.export(name, partial(layout.write, rows, n_gathered=n_gathered))
        metadata = {
            "schema": rows.schema.jsonValue(),
            "key": [],
            "n_extensions": 0,
            "layout": asdict(layout),
        }
        self.manifest["entries"][name].update(metadata)

    def append(self, name: str, rows: DataFrame, layout: Layout = UNBUCKETED) -> None:
        """Append ``rows`` to the table, creating it with ``layout`` if it does not exist."""
        self._extend(name, rows, [], layout)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], is_new: str | None = None
    ) -> None:
        """Upsert ``rows`` on the non-null ``key`` columns without rewriting the table.

        The key must include the table's layout key, so that all versions of a row land in the same buckets.
        ``is_new`` names an extra flag column, not part of the table, that is true only for keys never stored before.
        It lets readers shuffle little more than the rows that were actually updated.
        """
        if is_new and name in self.store:
            rows = rows.withColumnRenamed(is_new, _IS_NEW)
            self.manifest["entries"][name]["marks_new"] = True
        elif is_new:
            rows = rows.drop(is_new)
        self._extend(name, rows, list(key), UNBUCKETED)

    def _extend(
        self, name: str, rows: DataFrame, key: list[str], layout: Layout
    ) -> None:
        """Stage a delta, compacting to keep folder count and write amplification logarithmic in the commit count."""
        if name not in self.store:
            self.replace(name, rows, layout)
            return
        entry = self.manifest["entries"][name]
        entry.update(key=key or entry["key"], n_extensions=entry["n_extensions"] + 1)
        count = entry["n_extensions"]
        n_retained = len(entry["folders"])
        while count % MERGE_FACTOR == 0:
            count = count // MERGE_FACTOR
            n_retained = n_retained - (MERGE_FACTOR - 1)
        merged = _merge_versions(
            [*self.store._scan(name, self.store.folders(name)[n_retained:]), rows],
            entry["key"],
        )
        entry["folders"][n_retained:] = [
            self._new_folder(name, partial(self.store._layout(name).write, merged))
        ]

    def _new_folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        folder = f"{name}-{uuid4().hex}"
        self.writes.append(lambda: write_fn(f"{self.store.path}/data/{folder}"))
        return folder


def _drop_superseded_rows(
    base: DataFrame, delta: DataFrame, key: list[str]
) -> DataFrame:
    """Return the rows of ``base`` whose key is not in ``delta``."""
    if _IS_NEW not in delta.columns:
        return base.join(delta.select(*key), key, "left_anti").select(*base.columns)
    updated_keys = delta.where(~col(_IS_NEW).eqNullSafe(True)).select(*key)
    candidates, unmatched = split_by_bloom_filter(base, updated_keys, *key)
    return unmatched.union(_drop_superseded_rows(candidates, updated_keys, key))


def _merge_versions(versions: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union ``versions`` (oldest first) and keep the latest row per key. Without a key, keep all rows."""
    if any(_IS_NEW in df.columns for df in versions):
        versions = [
            df if _IS_NEW in df.columns else df.withColumn(_IS_NEW, lit(False))
            for df in versions
        ]
    if not key or len(versions) == 1:
        return reduce(DataFrame.unionByName, versions)
    versioned = (
        df.withColumn("_version", lit(version)) for version, df in enumerate(versions)
    )
    recency_rank = row_number().over(Window.partitionBy(*key).orderBy(desc("_version")))
    ranked = reduce(DataFrame.unionByName, versioned).withColumn("_age", recency_rank)
    return ranked.where(col("_age") == 1).drop("_version", "_age")
