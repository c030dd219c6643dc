"""Spark session defaults and the shared folder where jobs write their tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # percentile buffers are object aggregates; keep them in the hash map longer
    # before the sort-based fallback kicks in
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(master: str = "local[*]", app: str = "seaclim",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    On a cluster this names storage every executor can reach, and it must be
    set. Only a local-mode session without the setting (a laptop run) gets a
    fresh folder of its own, registered as the checkpoint directory.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="seaclim-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_tag(source_dir: str) -> str:
    """Short stable name for an input folder, so tables of different inputs never mix.

    A URI names the same folder from everywhere; only a plain path depends on the working folder.
    """
    name = source_dir.rstrip("/") if ":/" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(name.encode()).hexdigest()[:12]


def table_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of a long-lived table that later runs update in place (upserts, layouts)."""
    return f"{work_root(spark)}/seaclim/tables/{dataset_tag(source_dir)}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """Fresh output folder for one run of a product; never reused, never removed."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/seaclim/runs/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes in this block drop their shuffle files as they end, not when the driver next collects garbage.

    For intermediate tables: later steps read what was written, so the shuffled copy would only fill the executors' disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
