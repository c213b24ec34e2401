"""Helper for measuring the shuffle files written by a local Spark session."""

from contextlib import contextmanager, suppress
from pathlib import Path


@contextmanager
def shuffle_sizes(spark):
    """Yield a list that is populated on exit with the size in bytes of each new shuffle file still on disk."""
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

    existing_files, sizes = list_shuffle_files(), []
    yield sizes
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)
