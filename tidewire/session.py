"""Helpers for Spark sessions and the shared directory where jobs store intermediate results."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidewire.sinks.files import HadoopDirectory

# The library runs best with these settings, but its results don't depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CACHED_PLAN_REPARTITION_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tidewire").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidewire-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tidewire/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse and unpersist on exit. If an executor is lost, its partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_to_size(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` like ``cached``, but let adaptive query execution coalesce partitions to fit the data.

    Otherwise even a small DataFrame keeps all of its shuffle partitions.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_CACHED_PLAN_REPARTITION_CONF)
    with ExitStack() as stack:
        conf.set(_CACHED_PLAN_REPARTITION_CONF, "true")
        try:
            stack.enter_context(cached(rows))
        finally:
            conf.set(_CACHED_PLAN_REPARTITION_CONF, previous_value)
        yield rows


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Spark's Python workers, where it may not be installed.

    Executors receive a zipped copy through the shared directory. The process that plans a Python streaming
    source runs on the driver and ignores ``addPyFile`` files, so it finds the package through ``PYTHONPATH``.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    search_path = [
        entry
        for entry in sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        if entry
    ]
    if str(package_dir.parent) in search_path:
        return
    sc.environment["PYTHONPATH"] = os.pathsep.join(
        [*search_path, str(package_dir.parent)]
    )
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        staging_dir = HadoopDirectory(spark, new_work_dir(spark, "package"))
        staging_dir.create("tidewire.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{staging_dir.path}/tidewire.zip")
