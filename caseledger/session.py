"""Session helpers: where jobs may write, and a session builder for local use."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

STORE_CONF = "caseledger.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    ``spark.checkpoint.dir`` is read from the session; if it was set only through
    ``SparkContext.setCheckpointDir`` that folder is used instead.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    runtime = sc.getCheckpointDir()
    if runtime:
        return runtime.rstrip("/")
    if sc.master.startswith("local"):
        # Nothing is named: use the warehouse, which every task can reach.
        sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write tables need a shared folder"
    )


def store_dir(spark: SparkSession, source_dir: str) -> str:
    """Root folder of the stored registry built from the feeds in ``source_dir``.

    ``caseledger.store.dir`` wins when set.  Otherwise the store lies under the shared
    checkpoint folder, in a subfolder named after the source so that two sources never
    share a store.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    norm = os.path.normpath(source_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "source"
    return f"{shared_dir(spark)}/registry/{base}-{tag}"


def local_session(app: str = "caseledger", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


TASK_ROWS = 500_000  # rows that a task can sort in memory


def enough_tasks(spark: SparkSession, n_rows: int) -> tuple[int, ...]:
    """The number of tasks for ``repartition`` if rows need more than the session's shuffles have, else none."""
    tasks = -(-n_rows // TASK_ROWS)
    return (tasks,) if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else ()


def materialize(df, label: str = "step"):
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, and the result is a plain Parquet
    relation that may be joined with itself freely.
    """
    import uuid

    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
