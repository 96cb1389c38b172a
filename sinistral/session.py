"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session key for the most rows a side may have to be broadcast to every task.
BROADCAST_ROWS_KEY = "sinistral.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
# Most bytes of values a broadcast side may hold, whatever its rows.
BROADCAST_BYTES = 256 << 20

# Session key for how many ways a join key is spread when a side is too big to broadcast.
SALT_BUCKETS_KEY = "sinistral.join.saltBuckets"
DEFAULT_SALT_BUCKETS = 32


def build_session(master: str | None = None, app_name: str = "sinistral", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle per partition); AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value else default


def broadcast_limit(spark: SparkSession) -> int:
    return _conf_int(spark, BROADCAST_ROWS_KEY, DEFAULT_BROADCAST_ROWS)


def salt_buckets(spark: SparkSession) -> int:
    return _conf_int(spark, SALT_BUCKETS_KEY, DEFAULT_SALT_BUCKETS)


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and :data:`BROADCAST_BYTES` of values (one aggregation).

    Only call this on dimension-sized inputs (registry, delivery lists).  A
    plain count is a distributed partial aggregation; a count over a limit
    would gather up to ``max_rows`` rows into one task.  It is the proven
    size bound behind every broadcast.
    """
    limit = broadcast_limit(df.sparkSession) if max_rows is None else max_rows
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    rows, size = df.agg(F.count("*"), F.sum(sum(text, F.lit(8 * len(df.columns)))).cast("double")).first()
    return rows <= limit and (size or 0) <= BROADCAST_BYTES


def dealt_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` shuffled by ``keys``, for grouping by keys that few rows share.

    Grouping alone would first collect the keys of a whole input split in memory, to merge next to none.
    The number of partitions is stated, as small-looking ones would else be joined to few large ones:
    rows that compress well take many times their shuffled size in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder under the system
    temp directory; a cluster session without it is an error, because
    executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="sinistral-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the shared folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "sinistral-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; other faults are raised.

    A table that may have no part files needs its ``schema``.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` of ``folder`` and return the written table."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of the shared store; only for folders that the calling job made itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
