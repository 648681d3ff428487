"""Session helpers: the shared work folder, lineage cuts and a tuned builder.

Every job that has to cut lineage or persist an intermediate table writes under
the checkpoint folder the cluster names in ``spark.checkpoint.dir``.  The folder
is read from the session; a private one is created only for a local session
that has none, so laptops and tests work without setup while clusters never
fall back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, creating a private one only locally.

    Returns the configured folder itself (``spark.checkpoint.dir``), not the
    per-application subfolder Spark adds for RDD checkpoints, so that work
    saved by one application (a fitted model, say) is found by the next.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = current.rstrip("/").rsplit("/", 1)[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="plotline-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder (``<checkpoint dir>/plotline/...``)."""
    return "/".join([checkpoint_dir(spark), "plotline", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where later steps must see exactly the same rows in the same partitions
    (dense numbering, the input of a topic-model fit), and where recomputing a
    long lineage after a lost executor would be costly.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder in the shared work folder and read it back.

    Used for intermediate tables that several later steps read (the bags of
    words of a job, a numbered table): the upstream work runs once instead of
    once per consumer, and the lineage is cut.  Stored values, such as row
    codes computed before the write, are kept exactly.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_session(app_name: str = "plotline", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting protects the joins on hot keys (a film that gets a
    large share of all changes); the session time zone is UTC because all event
    times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
