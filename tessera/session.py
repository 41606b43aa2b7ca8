"""Session settings and the shared work folder used by jobs that write.

Jobs that publish tables, save outputs or run streams need a folder that
every executor can reach.  They use the folder that the cluster names in
``spark.checkpoint.dir``.  Only a local session, whose driver and executor are
one process, gets a temporary folder of its own when the setting is missing.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs in this library.  Adaptive execution
# re-plans joins from runtime sizes (a join side is broadcast only when its
# measured size is under the threshold) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target about 256 MB per shuffle partition and per scan split on large
    # inputs; adaptive execution merges smaller partitions up to this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Without that setting a ``local`` or ``local[n]`` session uses a temporary
    folder; any other session raises, so that no job silently writes to a
    folder that only one machine can see.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        # Set through SparkContext.setCheckpointDir, which adds a unique child.
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        folder = _process_folder()
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)")
    return folder.rstrip("/")


@functools.cache
def _process_folder() -> str:
    return tempfile.mkdtemp(prefix="tessera-")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def write_and_reread(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table under the shared folder and read it back.

    This cuts the lineage: later steps restart from the files, also after an
    executor is lost, and the optimizer sees the table's true size.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
