"""Session settings and the shared storage folder for materialised tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Settings the analyses rely on: adaptive execution re-plans joins and coalesces shuffle
# partitions from runtime sizes, skewed sort-merge joins are split, and timestamps are read
# without a zone shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan sizes for an input of ``input_bytes``.

    Scans split files into ``partition_bytes`` pieces; shuffles start with one partition per
    ``partition_bytes`` of input (at least 200, at most ``max_partitions``, since every map
    task tracks every reduce partition) and adaptive execution coalesces them towards the same
    advisory size. Column pruning and map-side combining make shuffles far smaller than the
    input, so the cap still leaves each task's share within executor memory.
    """
    partitions = min(max_partitions, max(200, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "paddock",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``master`` the session runs where ``spark-submit`` or the Spark settings say, and on
    this machine if they say nothing.
    """
    SparkContext._ensure_initialized()
    master = master or SparkConf().get("spark.master", "local[*]")
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set,
    a single-machine session gets a fresh local folder; on a cluster that is an error, because
    every machine would write to its own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local") or \
                spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="paddock-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder under the shared folder for one run of one job.

    Whoever writes there makes the folder: the path may lie in a store that only Spark reaches.
    """
    return f"{shared_dir(spark)}/paddock/{name}/{uuid.uuid4().hex}"
