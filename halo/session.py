"""Session settings that suit the library's operators.

The operators never change global settings on their own except
:func:`work_dir`, which assigns a checkpoint folder only when the session has
none.  Applications normally pass their own session; :func:`build_session` is a
convenience for scripts and tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffle partitions, turns joins
    # into broadcasts when a side turns out small, and splits skewed join
    # partitions (hub vertices make the edge table skewed on src).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "halo",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one.  When neither is set, a folder under the SQL warehouse
    location is assigned as the checkpoint folder so that ``checkpoint()``
    works too.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    base = os.path.join(warehouse.replace("file:", ""), "_halo_work")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`work_dir` for one run's table."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
