"""Session helpers: a tuned SparkSession and the shared folder for durable scratch data."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# SQL settings the jobs are tuned for: adaptive execution re-plans joins and partition
# counts from runtime sizes, splits skewed join partitions, and broadcasts only sides
# measured below the threshold. Each is applied only where the launcher's configuration
# (spark-defaults, --conf) does not already set it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Coalesce shuffle partitions toward the advisory size rather than toward the core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings.

    ``master`` is left to the launcher when None, as on a cluster. ``extra_conf`` and
    ``shuffle_partitions`` always apply; the web UI is off unless ``extra_conf`` turns it on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {"spark.ui.enabled": "false"}
    conf.update(extra_conf or {})
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    launcher = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key not in conf and not launcher.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def split_size(spark: SparkSession, size: int):
    """Within this block, a task reads at most ``size`` bytes of files. For jobs that do much work for each byte that they
    read: their tasks then stay short, and no core waits long for the last ones."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for durable intermediate data.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Jobs that
    cut lineage, keep streaming checkpoints or stage tables write below it, so every executor
    and a restarted driver can reach the data. Without one, a local session uses a scratch folder
    inside its table warehouse (``spark.sql.warehouse.dir``); a cluster raises, since that folder
    may be local to each machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.split("[")[0] == "local":
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            folder = f"{warehouse.rstrip('/')}/_quarry_scratch"
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def ensure_shared_folder(spark: SparkSession, fallback: str) -> str:
    """The checkpoint folder, set to ``fallback`` only when the session names none (local
    runs and tests)."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_folder(spark)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/quarry/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path for its calls."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path
