"""Session helpers: building a session, the checkpoint folder and the run clock.

Long lineages (ranked dimensions, iterative graph labelling, streaming state)
are cut with reliable checkpoints written to the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session may fall back to a private
temporary folder when that setting is missing.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrame, SparkSession

# The clock every job of one warehouse run shares unless the caller pins another.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def build_session(master: str = "local[*]", app: str = "strata", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder; a cluster
    session without it is an error, because checkpoints must be on storage that
    every executor and a restarted driver can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on this cluster")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the checkpoint folder and returns a DataFrame reading it.

    Cuts the lineage, so a lost executor recomputes from the checkpoint rather
    than from the raw tables, and pins results that would otherwise be
    recomputed differently (sampled range bounds, row positions).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(*steps, workers: int | None = None) -> list:
    """Runs independent steps (callables that submit Spark jobs) from several
    threads, so their jobs share the cluster instead of queueing; returns their
    results in order and re-raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    if len(steps) <= 1:
        return [s() for s in steps]
    with ThreadPoolExecutor(max_workers=workers or len(steps)) as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]
