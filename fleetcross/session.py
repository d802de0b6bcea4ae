"""Spark session settings and the shared work folder.

Jobs that keep state between runs (staged tables, delivery ledgers, stream
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. It must be shared storage that every executor and
the driver can reach; only a local-mode session may fall back to a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalesced shuffle
# partitions, runtime broadcast of small sides, skew splitting), UTC time, and
# no web UI.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files of intermediate tables once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fleetcross") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Small sample files: let each core take a few row groups instead of
        # packing a whole file into one split.
        .config("spark.sql.files.openCostInBytes", str(256 * 1024))
        .config("spark.sql.files.maxPartitionBytes", str(32 * 1024 * 1024))
    )
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, or else from the Spark context. When
    neither is set and Spark runs in local mode, a fresh temporary folder is
    given to the context; on a cluster that would be machine-local, so the job
    stops and asks for the setting instead.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on storage shared by the cluster"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcross-"))
    return context.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "fleetcross", job, uuid.uuid4().hex)


def state_dir(spark: SparkSession, job: str, inputs: str) -> str:
    """The folder where ``job`` keeps its state over the tables in ``inputs``.

    With the setting ``spark.fleetcross.state.dir``, a folder on shared storage,
    every call for the same inputs gets the same folder and goes on where the
    last one stopped. Without it, each call starts anew.
    """
    folder = spark.conf.get("spark.fleetcross.state.dir", None)
    if not folder:
        return run_dir(spark, job)
    return os.path.join(folder, job, hashlib.sha256(inputs.encode()).hexdigest()[:16])


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate table to the shared checkpoint folder and read it back.

    Cuts the lineage, so that later steps that use the table several times
    do not recompute it from the raw registers; the copy survives the loss
    of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
