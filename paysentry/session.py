"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. The library reads that setting and never
invents a machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Stream state (ids seen, running counts) grows with the data: keep it in
    # RocksDB on local disk rather than executor memory, checkpointing changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "paysentry", **conf: str) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def suggested_shuffle_partitions(input_bytes: int, target_bytes: int = 256 * 1024**2, minimum: int = 8) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of the input.

    Set it as ``spark.sql.shuffle.partitions`` (or AQE's initial partition number)
    for a run over ``input_bytes`` of Parquet; AQE then coalesces what turns out
    smaller. For 100 TB this gives about 400,000 partitions.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, because a machine-local folder would not
    survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and work tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/paysentry/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage", **options: str):
    """Write ``df`` as a Parquet table in a fresh folder under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives the loss of any
    executor, and keeps later passes columnar: a pass that needs one column
    reads one column. ``options`` are those of Spark's Parquet writer.
    """
    path = run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
