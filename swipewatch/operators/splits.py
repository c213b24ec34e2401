"""Exact-size splits of deduplicated transactions, independent of row order and partitioning.

Each split finds a boundary row and applies it as a predicate, so the table is never sorted or shuffled.
The input is scanned several times, so it should be cheap to scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from math import ceil, floor, isqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros, when

from swipewatch.functions.arithmetic import to_exact_fraction, floor_fraction_of
from swipewatch.functions.draws import SEED, random_below, random_long
from swipewatch.functions.metrics import is_fraud
from swipewatch.operators.skew import Groups, Sample
from swipewatch.operators.windows import Frame, count_rows, add_running_aggregates
from swipewatch.schema import TIME_ORDER
from swipewatch.session import map_concurrently

DEV_SHARE = 0.95
TEST_SHARE = 0.05
POOL_START = 0.3
VALIDATION_SHARE = 0.1
CALIBRATION_SHARE = 0.1
N_FOLDS = 5
# Approximate limit on the keys collected to the driver in each iteration of a boundary search.
MAX_COLLECTED_KEYS = 32_768

_Key = tuple[int, str]


class Ranking:
    """Finds exact split boundaries in a table ordered by an integer expression, then by ``event_id``.

    Uses Floyd-Rivest selection (1975). A sample brackets the boundary, then one scan counts the rows below that
    range and samples those inside it. This repeats until the range is small enough to collect. No shuffle is needed.
    """

    def __init__(
        self, rows: DataFrame, sort_value: Column, sample: Sample | None = None
    ) -> None:
        self._rows, self._number = rows, sort_value
        self.size = sample.n_rows if sample else rows.count()
        if sample:
            self._sampled = sorted(
                map(tuple, sample.rows.select(sort_value, "event_id").collect())
            )
        else:
            self._sampled = self._draw(rows, self.size, attempt=0)

    def among_first(self, n_rows: int) -> Column:
        """Return a predicate matching the first ``n_rows`` rows."""
        return (
            self._up_to(self._key_at(n_rows))
            if 0 < n_rows < self.size
            else lit(n_rows > 0)
        )

    def _up_to(self, key: _Key) -> Column:
        sort_value, event_id = key
        return (self._number < sort_value) | (
            (self._number == sort_value) & (col("event_id") <= event_id)
        )

    def _key_at(self, rank: int) -> _Key:
        rows = self._rows
        size = self.size
        keys = self._sampled
        for attempt in count(1):
            if len(keys) == size:
                return keys[rank - 1]
            # Allow four standard deviations each way. If the boundary falls outside, the counts show on which side.
            center = rank * len(keys) // size
            margin = 2 * isqrt(len(keys)) + 1
            is_below = (
                self._up_to(keys[center - margin]) if center >= margin else lit(False)
            )
            is_above = (
                ~self._up_to(keys[center + margin])
                if center + margin < len(keys)
                else lit(False)
            )
            expected_size = min(size, 2 * margin * size // max(1, len(keys)))
            metrics = Observation()
            observed_df = rows.observe(
                metrics,
                count_if(is_below).alias("below"),
                count_if(is_above).alias("above"),
            )
            keys = self._draw(
                observed_df.where(~is_below & ~is_above), expected_size, attempt
            )
            n_below = metrics.get["below"]
            n_above = metrics.get["above"]
            if rank <= n_below:
                rows = rows.where(is_below)
                size = n_below
                keys = []
            elif rank > size - n_above:
                rows, size, keys, rank = (
                    rows.where(is_above),
                    n_above,
                    [],
                    rank - (size - n_above),
                )
            else:
                rows = rows.where(~is_below & ~is_above)
                size = size - n_below - n_above
                rank = rank - n_below

    def _draw(self, rows: DataFrame, expected_size: int, attempt: int) -> list[_Key]:
        """Collect and sort the row keys, sampling them if there are too many."""
        interval = max(1, ceil(expected_size / MAX_COLLECTED_KEYS))
        sample_df = rows.where(
            random_below(interval, SEED, f"selection {attempt}", "event_id") == 0
        )
        keys = sample_df.select(self._number.alias("number"), "event_id").toArrow()
        return sorted(zip(*keys.to_pydict().values()))


def _build_time_ranking(rows: DataFrame, sample: Sample | None = None) -> Ranking:
    return Ranking(rows.select(*TIME_ORDER), unix_micros("transaction_time"), sample)


def _classes(labelled_df: DataFrame) -> list[DataFrame]:
    return [labelled_df.where(~is_fraud()), labelled_df.where(is_fraud())]


def add_time_rank(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based chronological ``time_rank`` and the row count ``n_ranked`` per ``partition_by`` group."""
    groups = Groups.of(rows, *partition_by)
    return add_running_aggregates(
        rows,
        groups,
        TIME_ORDER,
        time_rank=count_rows(),
        n_ranked=count_rows(Frame.WHOLE),
    )


def in_earliest(share: float) -> Column:
    """Return a predicate matching the earliest ``share`` of rows, rounded down. Requires :func:`add_time_rank`."""
    return col("time_rank") <= floor_fraction_of(col("n_ranked"), share)


def chronological_split(
    rows: DataFrame, dev_share: float = DEV_SHARE, sample: Sample | None = None
) -> DataFrame:
    """Add ``split``: ``dev`` for the earliest ``dev_share`` of the rows and ``test`` for the rest."""
    ranking = _build_time_ranking(rows, sample)
    is_dev = ranking.among_first(floor(to_exact_fraction(dev_share) * ranking.size))
    return rows.withColumn("split", when(is_dev, "dev").otherwise("test"))


def calibration_split(
    rows: DataFrame,
    calibration_share: float = CALIBRATION_SHARE,
    sample: Sample | None = None,
) -> DataFrame:
    """Split like :func:`chronological_split`, dividing ``dev`` into ``train`` then ``calibration`` (rounded up)."""
    ranking = _build_time_ranking(rows, sample)
    n_dev = floor(to_exact_fraction(DEV_SHARE) * ranking.size)
    split_ends = n_dev - ceil(to_exact_fraction(calibration_share) * n_dev), n_dev
    is_train, is_dev = map_concurrently(
        rows.sparkSession, ranking.among_first, split_ends
    )
    return rows.withColumn(
        "split", when(is_train, "train").when(is_dev, "calibration").otherwise("test")
    )


def recent_holdout_split(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    pool_start: float = POOL_START,
    seed: int = SEED,
    sample: Sample | None = None,
) -> DataFrame:
    """Add ``in_pool`` and ``split``, randomly holding out ``test_share`` of all rows from a pool of recent ones.

    The pool excludes the earliest ``pool_start`` fraction of rows. Rows that are not held out are ``dev``.
    """
    ranking = _build_time_ranking(rows, sample)
    n_early, n_test = (
        floor(to_exact_fraction(share) * ranking.size)
        for share in (pool_start, test_share)
    )
    if n_test > ranking.size - n_early:
        raise ValueError(
            f"cannot draw {n_test} test rows from a pool of {ranking.size - n_early}"
        )
    in_pool = ~ranking.among_first(n_early)
    pool_df = rows.where(in_pool).select("event_id")
    pool_sample = sample and sample.where(in_pool, ranking.size - n_early)
    is_sampled = Ranking(
        pool_df, random_long(seed, "holdout", "event_id"), pool_sample
    ).among_first(n_test)
    return rows.withColumns(
        {
            "in_pool": in_pool,
            "split": when(in_pool & is_sampled, "test").otherwise("dev"),
        }
    )


def allocate_class_quotas(class_sizes: Sequence[int], n_samples: int) -> list[int]:
    """Allocate ``n_samples`` across classes by the largest remainder method. Ties go to the earlier class."""
    shares = [divmod(n_samples * size, sum(class_sizes) or 1) for size in class_sizes]
    n_remaining = n_samples - sum(quota for quota, _ in shares)
    rounded_up_labels = sorted(
        range(len(class_sizes)), key=lambda label: -shares[label][1]
    )[:n_remaining]
    return [
        quota + (label in rounded_up_labels) for label, (quota, _) in enumerate(shares)
    ]


def stratified_sample_mask(
    labelled_df: DataFrame, share: float = VALIDATION_SHARE, seed: int = SEED
) -> Column:
    """Return a predicate matching a random ``share`` of rows, rounded up and stratified by class."""
    spark = labelled_df.sparkSession
    random_key = random_long(seed, "validation", "event_id")
    rankings = map_concurrently(
        spark,
        lambda rows: Ranking(rows.select("event_id"), random_key),
        _classes(labelled_df),
    )
    class_sizes = [ranking.size for ranking in rankings]
    quotas = allocate_class_quotas(
        class_sizes, ceil(to_exact_fraction(share) * sum(class_sizes))
    )
    legit_mask, fraud_mask = map_concurrently(
        spark, lambda label: rankings[label].among_first(quotas[label]), (0, 1)
    )
    return when(is_fraud(), fraud_mask).otherwise(legit_mask)


def stratified_split(
    labelled_df: DataFrame, validation_share: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``validation`` for rows matching :func:`stratified_sample_mask` and ``train`` for the rest."""
    is_validation = stratified_sample_mask(labelled_df, validation_share, seed)
    return labelled_df.withColumn(
        "split", when(is_validation, "validation").otherwise("train")
    )


def add_folds(labelled_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` by splitting each class into equal chronological blocks. Earlier folds may get one extra row."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {n_folds}")

    def assign_folds(rows: DataFrame) -> Column:
        ranking = _build_time_ranking(rows)
        fold_size, remainder = divmod(ranking.size, n_folds)
        fold_ends = [
            fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)
        ]
        prefix_masks = map_concurrently(
            rows.sparkSession, ranking.among_first, fold_ends
        )
        earlier_folds = (when(mask, fold) for fold, mask in enumerate(prefix_masks))
        return coalesce(*earlier_folds, lit(n_folds - 1))

    legit_fold, fraud_fold = map_concurrently(
        labelled_df.sparkSession, assign_folds, _classes(labelled_df)
    )
    return labelled_df.withColumn(
        "fold", when(is_fraud(), fraud_fold).otherwise(legit_fold)
    )
