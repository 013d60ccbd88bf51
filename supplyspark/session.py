"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.supplyspark.work.dir"


def local_session(app: str = "supplyspark", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs out; clusters bring their own session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder that holds the written tables and stream checkpoints.

    Taken from ``spark.supplyspark.work.dir`` when set, otherwise from the
    cluster's ``spark.checkpoint.dir``. Only a local session with neither set
    gets a fresh temporary folder; on a cluster that is an error, since a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir (or spark.supplyspark.work.dir) to a shared folder")
        root = tempfile.mkdtemp(prefix="supplyspark-")
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def source_tag(source_dir: str) -> str:
    """A short, stable folder name for the tables derived from one input folder."""
    clean = source_dir.rstrip("/")
    tail = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in clean.rsplit("/", 1)[-1])
    return f"{tail}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def scale_conf(input_bytes: int, executor_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings for running the jobs over ``input_bytes`` of raw extracts.

    Shuffle partitions are sized so that a partition of the largest shuffle
    (about the size of the order and shipment extracts together) stays near
    ``partition_bytes``, and never below two per core; adaptive execution then
    merges small ones and splits skewed ones (a customer with a tenth of all
    orders is split across tasks rather than sorted in one). Broadcasts stay
    under a fixed threshold, so a growing dimension switches to a shuffle
    join on its own. Streaming state lives in RocksDB, off the JVM heap.
    """
    shuffle = max(2 * executor_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
