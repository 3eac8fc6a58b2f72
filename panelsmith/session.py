"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelsmith") -> SparkSession:
    """A local session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and must be set; without it
    the executors would each write to their own disk.  Only a local session, where
    all tasks share the driver's disk, gets a fresh folder when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="panelsmith-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one job's stored tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, tasks: list[Callable]) -> list:
    """Results of ``tasks``, as many at once as the session has cores."""
    wrap = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, spark.sparkContext.defaultParallelism)) as pool:
        return [f.result() for f in [pool.submit(wrap(task)) for task in tasks]]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, name)


def ship_code() -> None:
    """Let Python workers run this package's kernels without installing it:
    functions from ``panelsmith`` are pickled by value into each task."""
    import sys

    from pyspark import cloudpickle

    root = sys.modules["panelsmith"]
    try:
        cloudpickle.register_pickle_by_value(root)
    except ValueError:
        pass
