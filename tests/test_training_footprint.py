"""Large training jobs keep one training set on disk at a time and clean up shuffle files from completed steps."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from swipewatch.model.boosting import TrainingSet, TreeSettings
from swipewatch.sources.scratch import materialize

STUMP = TreeSettings(trees=1, depth=1)


@pytest.fixture
def sets_on_disk(monkeypatch):
    """Treat small tables as large ones, and record how many training sets are on disk after each fit."""
    monkeypatch.setattr("swipewatch.session.CONCURRENT_ROWS_PER_CORE", 1, raising=False)
    files = []
    counts = []
    original_init = TrainingSet.__init__
    original_fit = TrainingSet.fit

    def spy_init(self, *args):
        original_init(self, *args)
        files.append(Path(urlparse(self._rows.inputFiles()[0]).path))

    def spy_fit(self, *args, **kwargs):
        model = original_fit(self, *args, **kwargs)
        counts.append(sum(file.exists() for file in files))
        return model

    monkeypatch.setattr(TrainingSet, "__init__", spy_init)
    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    return counts


def test_shuffle_files_are_cleaned_up_after_long_step(spark, monkeypatch):
    monkeypatch.setattr(
        "swipewatch.sources.scratch.LONG_STEP_SECONDS", 0, raising=False
    )
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    materialized_df = materialize(spark.range(1_000).repartition(3))
    deadline = time.monotonic() + 30
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert materialized_df.count() == 1_000
