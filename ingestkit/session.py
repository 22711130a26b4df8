"""Session helpers: shared storage location, UTC handling and shipping this package to workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ingestkit") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, Arrow on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
    temporary folder; a cluster session without it is a configuration error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="ingestkit-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder for one run's intermediate table."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared folder and read again, so that later uses do not compute them anew."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable inside Python workers (needed by the Arrow UDFs)."""
    sc = spark.sparkContext
    if getattr(sc, "_ingestkit_shipped", False):
        return
    out = tempfile.mkdtemp(prefix="ingestkit-pkg-")
    archive = os.path.join(out, "ingestkit.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._ingestkit_shipped = True


def as_utc(value) -> datetime:
    """Normalise a run time given as text or datetime to an aware UTC datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    text = str(value).strip().replace("T", " ").rstrip("Z")
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def as_day(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value).strip()[:10])


def ts_literal(value) -> Column:
    """A timestamp literal for a UTC run time, independent of the session time zone; a column stays as it is."""
    if isinstance(value, Column):
        return value
    micros = int(as_utc(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def utc_text(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
