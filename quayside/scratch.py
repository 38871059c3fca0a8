"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Small row groups and pages give fine-grained statistics, so predicate pushdown can skip more data.
_SPILL_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 2000,
}

_ROWS_PER_TASK = 20_000

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get("spark.checkpoint.dir", None)
            if not folder:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        "set spark.checkpoint.dir to a folder that all executors share"
                    )
                folder = tempfile.mkdtemp(prefix="quayside-")
                atexit.register(shutil.rmtree, folder, ignore_errors=True)
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage.

    A checkpoint inherits the optimizer's size estimate, and each join multiplies estimates. In a loop the number of
    digits would keep doubling until planning stalls, so an estimate that exceeds a signed 64-bit integer is dropped.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed_df = rows.checkpoint()
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def measure(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named SQL aggregates in the same pass.

    A small result is coalesced so that it is read in a single wave of tasks, regardless of the shuffle partition count.
    """
    observation = Observation()
    metric_exprs = [
        expr(f"{aggregate} AS {name}")
        for name, aggregate in {**aggregates, "_n": "count(*)"}.items()
    ]
    checkpointed_df = materialize(rows.observe(observation, *metric_exprs))
    metrics = dict(observation.get)
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        metrics.pop("_n") // _ROWS_PER_TASK,
    )
    return checkpointed_df.coalesce(n_partitions), metrics


def checkpoint_compacted(rows: DataFrame) -> DataFrame:
    """Checkpoint and coalesce ``rows``. Intended for iterative algorithms, whose DataFrames tend to shrink."""
    return measure(rows)[0]


def read_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed result cached under ``folder``, first writing it from ``compute`` if there is none.

    Each attempt writes Parquet to its own subfolder, so an interrupted attempt is neither read nor removed.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    attempt_paths = (
        [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    )
    result_path = min(
        (
            path.toString()
            for path in attempt_paths
            if fs.exists(path.suffix("/_SUCCESS"))
        ),
        default=None,
    )
    if result_path is None:
        result_path = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
        compute().write.parquet(result_path, compression="zstd")
    return spark.read.parquet(result_path)


@contextmanager
def spilled(rows: DataFrame, sort_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Store ``rows`` as temporary Parquet files for the duration of a ``with`` block.

    Unlike a checkpoint, this allows column pruning and data skipping on the ``sort_by`` columns.
    Each task writes one file, so reads stay as balanced as the write was.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "spill")
    sorted_df = rows.sortWithinPartitions(*sort_by) if sort_by else rows
    try:
        sorted_df.write.options(**_SPILL_WRITE_OPTIONS).parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
