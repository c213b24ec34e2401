"""Hash bucketing for stored tables, so that a small load scans only a small part of a table.

Rows are bucketed by key hash using Spark's ``partitionBy``. Readers prune buckets that cannot contain their keys
and use Parquet statistics to skip most of the remaining sorted files. The bucket count grows with the square root
of the row count, which balances listing cost against per-bucket read cost. Small tables are not bucketed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, lit, pmod, xxhash64

from swipewatch.session import task_count
from swipewatch.sources.filesystem import list_names

# A table gets n buckets once it has n * n * ROWS_PER_SQUARED_BUCKET rows.
ROWS_PER_SQUARED_BUCKET = 1_024
MAX_BUCKETS = 4_096
# Maximum number of keys to push down to the Parquet reader as a filter.
MAX_PUSHED_KEYS = 256

_BUCKET_FOLDER = re.compile(r"bucket_of_(\d+)=(\d+)")


def _compute_bucket_count(n_rows: int) -> int:
    return min(
        MAX_BUCKETS,
        1 << max(1, isqrt(n_rows // ROWS_PER_SQUARED_BUCKET)).bit_length() - 1,
    )


@dataclass(frozen=True)
class Layout:
    """A table's lookup key (non-null string columns) and file sort order, which defaults to the key."""

    key: Sequence[str] = ()
    order: Sequence[str] = ()

    def gather(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Repartition ``n_rows`` rows by key so each partition maps to one bucket, adding its ID as ``_lot``.

        Operations grouped by ``_lot`` and key, followed by :meth:`write`, need no further shuffle.
        """
        n_buckets = _compute_bucket_count(n_rows)
        n_partitions = n_buckets * ceil(
            task_count(rows.sparkSession, n_rows) / n_buckets
        )
        partition_id = pmod(xxhash64(*self.key), lit(n_partitions)).cast("int")
        return rows.withColumn("_lot", partition_id).repartitionById(
            n_partitions, "_lot"
        )

    def write(
        self, rows: DataFrame, folder: str, n_gathered: int | None = None
    ) -> None:
        """Write ``rows`` to a new folder. Adaptive query execution splits skewed buckets across tasks.

        If each partition already spans only a few buckets, pass the row count as ``n_gathered`` to skip the shuffle.
        """
        n_buckets = (
            _compute_bucket_count(rows.count() if n_gathered is None else n_gathered)
            if self.key
            else 1
        )
        if n_buckets == 1:
            rows.write.parquet(folder)
            return
        bucket = f"bucket_of_{n_buckets}"
        bucketed = rows.withColumn(bucket, pmod(xxhash64(*self.key), lit(n_buckets)))
        bucketed = (
            bucketed.hint("rebalance", bucket) if n_gathered is None else bucketed
        )
        bucketed.sortWithinPartitions(
            bucket, *(self.order or self.key)
        ).write.partitionBy(bucket).parquet(folder)

    def read(
        self, reader: DataFrameReader, folders: Sequence[str], keys_of: DataFrame | None
    ) -> list[DataFrame]:
        """Return one pruned DataFrame per folder, containing at least the rows whose key is in ``keys_of``."""
        reader = reader.option("recursiveFileLookup", True)
        can_prune = bool(self.key) and keys_of is not None
        listings = [
            list_names(keys_of.sparkSession, folder) if can_prune else []
            for folder in folders
        ]
        buckets = [
            list(filter(None, map(_BUCKET_FOLDER.fullmatch, names)))
            for names in listings
        ]
        if not any(buckets):
            return [reader.parquet(folder) for folder in folders]

        keys = keys_of.select(
            self.key[0], pmod(xxhash64(*self.key), lit(MAX_BUCKETS)).alias("finest")
        )
        key_sample = keys.distinct().limit(MAX_PUSHED_KEYS + 1).collect()
        can_push_down = len(key_sample) <= MAX_PUSHED_KEYS
        key_hashes = {
            row.finest
            for row in (
                key_sample
                if can_push_down
                else keys.select("finest").distinct().collect()
            )
        }
        predicate = (
            col(self.key[0]).isin([value for value, _ in key_sample])
            if can_push_down
            else lit(True)
        )

        def prune_paths(folder: str, matches: Sequence[re.Match]) -> list[str]:
            if not matches:
                return [folder]
            bucket_ids = {key_hash % int(matches[0][1]) for key_hash in key_hashes}
            return [
                f"{folder}/{bucket[0]}"
                for bucket in matches
                if int(bucket[2]) in bucket_ids
            ]

        return [
            reader.parquet(*prune_paths(*pair)).where(predicate)
            for pair in zip(folders, buckets, strict=True)
        ]


UNBUCKETED = Layout()
BY_EVENT = Layout(["event_id"])
BY_ACCOUNT = Layout(["account_number"])
BY_MERCHANT = Layout(["merchant_id"])
