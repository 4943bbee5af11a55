"""Session settings for running the reports over large tables.

``configure_for_scale`` sets runtime SQL options on an existing session from the measured size
of the store tables: adaptive execution with skew-join splitting and partition coalescing,
shuffle and scan partitions sized so each task handles a few hundred megabytes, and the RocksDB
state store for the streaming views (so per-invoice and per-customer state lives on disk).
It only sets options the caller has not set explicitly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salescope.sources.tables import TABLE_NAMES, table_path

TARGET_TASK_BYTES = 256 * 1024 * 1024
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_bytes(spark: SparkSession, location: str, fmt: str = "parquet") -> int:
    """Total stored size of the nine store tables under ``location`` (Hadoop file-system sizes)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in TABLE_NAMES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(location, name, fmt))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def scale_settings(input_bytes: int) -> dict[str, str]:
    """Recommended runtime options for reports over ``input_bytes`` of stored tables."""
    # Compressed columnar input expands in memory; start from one shuffle partition per target
    # task size of input and let adaptive execution coalesce small ones.
    partitions = max(input_bytes // TARGET_TASK_BYTES, 200)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_TASK_BYTES),
        # Coalesce shuffle partitions to the advisory size, not to the default parallelism.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_TASK_BYTES),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        # Commit only the state changes of each micro-batch instead of state snapshots.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def configure_for_scale(spark: SparkSession, location: str, fmt: str = "parquet") -> dict[str, str]:
    """Apply ``scale_settings`` for the tables at ``location`` where the session has no explicit
    value; returns the options that were set."""
    applied = {}
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in scale_settings(table_bytes(spark, location, fmt)).items():
        if key not in explicit:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
