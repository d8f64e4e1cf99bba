"""Session settings and the shared working folder.

Every job that must cut lineage or keep state (checkpoints, landed tables,
stream state, warehouse snapshots) writes below the folder named by
``spark.checkpoint.dir``.  On a cluster that folder is shared storage; the
library never invents a machine-local folder there.  Only a local-mode session
without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zoneless timestamps are read as UTC wall time,
# adaptive execution re-plans joins and splits skewed partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    work_root(spark)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sparkdw")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a new temporary folder; any
    other master must be configured explicitly.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        if not current:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="sparkdw-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A deterministic path under the work root, for retry-safe outputs."""
    return "/".join([work_root(spark), *parts])


def landed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: computed once,
    however often it is used, and still there when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """``df`` materialized to the shared checkpoint folder (lineage cut).

    Resolves the folder first, so a session without ``spark.checkpoint.dir``
    still works in local mode.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Gives ``start(step, *needs)``, which runs a step next to the others started, so
    that its jobs take the cores they leave free.

    A step is called with the results of its ``needs``, steps started before it.  At
    the end all are waited for; if one failed, its error is raised.
    """
    work_root(spark)
    started: list[Future] = []

    def start(step: Callable, *needs: Future) -> Future:
        run = inheritable_thread_target(spark)(lambda: step(*[n.result() for n in needs]))
        started.append(pool.submit(run))
        return started[-1]

    with ThreadPoolExecutor(16) as pool:
        yield start
    for step in started:
        step.result()
