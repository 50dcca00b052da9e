"""Measure the disk usage of Spark shuffle files."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_peak_shuffle_bytes(
    spark: SparkSession, action: Callable[[], list]
) -> tuple[list, int]:
    """Run `action` and return its result and the peak total size of its shuffle files in bytes."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    peak_bytes = 0
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.1).not_done:
            with suppress(FileNotFoundError):
                peak_bytes = max(
                    peak_bytes,
                    sum(
                        file.stat().st_size
                        for file in list_shuffle_files() - existing_files
                    ),
                )
    return future.result(), peak_bytes
