"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stocktide.sources.files import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_folders: WeakKeyDictionary[DataFrame, HadoopFolder] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also accept externally built sessions."""
    builder = SparkSession.builder.appName("stocktide")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if is_local(spark) and not spark.conf.get(PARTITIONS_SETTING, None):
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, capped in local mode, for work Spark cannot size automatically."""
    configured = int(spark.conf.get(PARTITIONS_SETTING))
    return (
        min(configured, 4 * spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster must name one.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stocktide-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for runs with no explicit output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so the result survives executor loss.

    Unlike a checkpoint, Parquet provides size statistics for join planning and supports column pruning.
    The scratch folder is deleted by :func:`release_materialized` or when the application exits.
    """
    spark = df.sparkSession
    folder = HadoopFolder(spark, new_folder(spark, "scratch"))
    df.write.mode("errorifexists").parquet(folder.uri)
    folder.file_system.deleteOnExit(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.uri)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch folders of DataFrames returned by :func:`materialize` in this run.

    Released DataFrames must not be read again. Any other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            folder.file_system.cancelDeleteOnExit(folder.path)
            folder.file_system.delete(folder.path, True)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, raising the first failure after all finish."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
