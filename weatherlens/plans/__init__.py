"""Planning helpers: size-checked broadcasts and shared scratch locations."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Upper bound for broadcasting when the session sets none (Spark's default).
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
# Bytes charged per row and per string character when sizing a small side.
ROW_OVERHEAD_BYTES = 48


def _bytes_setting(spark: SparkSession, key: str, default: int) -> int:
    raw = spark.conf.get(key, None)
    if raw is None:
        return default
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def broadcast_limit(spark: SparkSession) -> int:
    """Largest side, in bytes, that joins may broadcast (-1 disables)."""
    return _bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_BYTES)


def measured_bytes(df: DataFrame) -> int:
    """Size of a small frame: one aggregate job over its rows.

    Strings are charged by length, lists of dates by their dates, other columns by a fixed overhead.
    """
    total_len = F.lit(0)
    for name, kind in df.dtypes:
        if kind == "string":
            total_len = total_len + F.coalesce(F.length(name), F.lit(0))
        elif kind == "array<date>":
            total_len = total_len + 8 * F.coalesce(F.array_size(name), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total_len).alias("chars")).first()
    n, chars = row["n"], row["chars"] or 0
    width = 8 * len(df.columns)
    return int(n * (ROW_OVERHEAD_BYTES + width) + chars)


def broadcast_if_small(small: DataFrame, limit: int | None = None) -> DataFrame | None:
    """`small` marked for broadcast if its measured size is under the limit, else None.

    Its rows are computed once, into the shared checkpoint folder. They are not
    cached: Spark would hand a cached frame to later reads of the same paths,
    which may hold new files by then.
    """
    spark = small.sparkSession
    limit = broadcast_limit(spark) if limit is None else limit
    if limit < 0:
        return None
    shared_dir(spark)
    small = small.checkpoint()
    size = measured_bytes(small)
    if size <= limit:
        log.info("broadcasting %d bytes", size)
        return F.broadcast(small)
    log.info("side of %d bytes exceeds %d", size, limit)
    return None


def guarded_broadcast(small: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast `small` only when its measured size is under the limit.

    Beyond the limit the frame is returned as it is, so Spark plans a shuffle
    join and adaptive execution splits any skewed key.
    """
    marked = broadcast_if_small(small, limit)
    return small if marked is None else marked


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from `spark.checkpoint.dir`.

    Only when a local session names none is a fresh local folder created and
    set as the checkpoint folder. On a cluster that would be a folder of one
    machine, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="weatherlens-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared scratch folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, computed once into a new folder of the shared scratch folder; for frames that several steps read."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
