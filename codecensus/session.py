"""Spark session settings and the shared working folder.

Jobs that must materialize intermediate results (staged census rows, stream
state, scratch history stores) write them under the folder the cluster names in
`spark.checkpoint.dir`, so that they survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time,
# splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}

# Streams keep one state entry per distinct row and per join side for their whole
# life; RocksDB keeps that state on local disk instead of the executor heap.
# A join keeps all its state in one store of a partition instead of four, and a batch
# saves its changes alone, so that it costs little beyond the rows that it brings.
# Entries aren't counted, since that looks each one up before it is written.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "codecensus", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect.

    Without `shuffle_partitions` a local session has 8, and a cluster keeps its own number.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update(STREAMING_CONF)
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def keep_state_on_disk(spark: SparkSession) -> None:
    """Have streams started from now on keep their state in RocksDB, however the session was built."""
    for key, value in STREAMING_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A private local folder is made only for a local master with none set; a
    cluster session without `spark.checkpoint.dir` is refused, since a folder
    on one machine is not visible to the executors and does not survive them.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        folder = tempfile.mkdtemp(prefix="codecensus-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder (nothing is created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write rows once to a fresh table in the shared folder and read them back.

    The lineage is cut, later reads repeat no work, and joins are planned by the
    measured size of the files. Each join shuffles the table on its own, which
    lets adaptive execution split a key that many rows of the other side share.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
