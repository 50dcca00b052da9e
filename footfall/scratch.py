"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

# Directories written by `materialize` within the innermost function decorated with `releases_steps`.
_materialized_steps: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("steps")


def get_scratch_root(spark: SparkSession) -> str:
    """Give the folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every machine of the cluster can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="footfall-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        root_dir = f"file://{temp_dir}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root, without creating it."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate its lineage. This is the faster option for iterative algorithms."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read it back, giving later steps column pruning and accurate size statistics.

    The result is bound to `target_session`, if provided.
    """
    step_dir = new_scratch_dir(rows.sparkSession, "step")
    rows.write.parquet(step_dir)
    _materialized_steps.get([]).append((rows.sparkSession, step_dir))
    return (
        (target_session or rows.sparkSession).read.schema(rows.schema).parquet(step_dir)
    )


def releases_steps(
    function: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a function to delete its materialized steps on exit, except those its returned DataFrame reads."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        steps: list[tuple[SparkSession, str]] = []
        token = _materialized_steps.set(steps)
        result = None
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _materialized_steps.reset(token)
            referenced_dirs = (
                _get_input_dirs(result)
                if steps and isinstance(result, DataFrame)
                else set()
            )
            for spark, step_dir in steps:
                if step_dir.split("/")[-1] in referenced_dirs:
                    _materialized_steps.get([]).append((spark, step_dir))
                else:
                    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(step_dir)
                    path.getFileSystem(
                        spark.sparkContext._jsc.hadoopConfiguration()
                    ).delete(path, True)

    return wrapper


def _get_input_dirs(rows: DataFrame) -> set[str]:
    """Return the names of the directories a plan reads. `inputFiles` alone misses subqueries and cached plans."""
    spark = rows.sparkSession
    plan = rows._jdf.queryExecution().analyzed()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    leaves = [
        leaf
        for query in [plan, *as_list(plan.subqueriesAll())]
        for leaf in as_list(query.collectLeaves())
    ]
    scans = [
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, leaf
        )
        for leaf in leaves
    ]
    return {
        files[0].split("/")[-2] for scan in scans if len(files := scan.inputFiles())
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, clean up shuffle files as each query ends instead of waiting for garbage collection."""
    if spark.conf.get(SHUFFLE_CLEANUP_KEY).lower() == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, False)
