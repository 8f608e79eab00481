"""Session helpers: building a session, the checkpoint folder, cutting lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry") -> SparkSession:
    """A session suited to running the jobs on one machine."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    It is taken from ``spark.checkpoint.dir``, which on a cluster must name a
    shared file system. Only a local master may fall back to a fresh folder of
    its own, because there every task runs on the same machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a reader of it.

    Used before plans that evaluate the same rows twice and rely on a stable
    partition layout, and between iterations of loops, so that a lost executor
    recomputes from the checkpoint instead of from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for a written table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def _path_on_its_system(spark: SparkSession, path: str):
    """A Hadoop path and its file system, which may be one that only Spark can reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    found, system = _path_on_its_system(spark, path)
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def written_once(make: Callable[[], DataFrame], spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, computed and written only if no earlier run has finished it.

    Every attempt has a folder of its own under ``path``, so one that was cut off does no harm.
    """
    pattern, system = _path_on_its_system(spark, f"{path}/*/_SUCCESS")
    done = sorted(str(status.getPath().getParent()) for status in system.globStatus(pattern) or [])
    if not done:
        done = [f"{path}/{uuid.uuid4().hex}"]
        make().write.parquet(done[0])
    return spark.read.parquet(done[0])
