"""Session settings and the shared scratch location.

Jobs that write tables need a folder every executor can reach. It comes from the session's
``spark.checkpoint.dir`` (set by the cluster to shared storage); the library never picks a machine-local
folder itself.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and coalesces shuffle partitions at
# run time and splits skewed join partitions, which matters because one pickup zone carries a large share
# of trips.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none: in local mode (one machine, so its disk is what every executor shares) a
    fresh scratch folder is created and set as the checkpoint folder; on a cluster this raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at shared storage (e.g. an object store or HDFS "
                "folder) so that tables and stream checkpoints survive the loss of an executor"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftguard-"))
        path = sc.getCheckpointDir()
    return str(path).rstrip("/")


# Target bytes per shuffle partition and per file split: large enough to amortise task overhead, small
# enough that a sort or hash build of one partition fits in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scaled_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for a job reading ``input_bytes``: the initial shuffle partition count gives each
    partition about ``target_partition_bytes`` (adaptive execution coalesces smaller ones at run time),
    file splits are the same size, and skewed partitions above a few times the target are split. A larger
    target gives fewer partitions to keep track of."""
    partitions = max(200, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def apply_recommended_conf(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Apply :data:`RECOMMENDED_CONF` to a running session (runtime SQL settings only) and, when the
    expected input size is given, the partition sizing of :func:`scaled_conf`."""
    settings = dict(RECOMMENDED_CONF)
    if input_bytes is not None:
        settings.update(scaled_conf(input_bytes))
    for key, value in settings.items():
        spark.conf.set(key, value)
