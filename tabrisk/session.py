"""Session helpers: building a local session and finding the shared scratch folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabrisk") -> SparkSession:
    """A local session configured the way the tests and the benchmark run it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage is cut by writing tables under this folder, never to a
    machine-local temporary path.  On a cluster the setting must be present.
    A local-mode session without one (a test or a laptop run) gets a fresh
    folder of its own, since there every task shares the one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tabrisk-checkpoint-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir() or fallback
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one step."""
    return f"{checkpoint_root(spark)}/tabrisk/{name}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str, base: str | None = None, source: str | None = None) -> str:
    """Where a job writes a named output table.

    ``base`` wins when given; otherwise outputs go under the checkpoint root so
    that every executor and a restarted driver see them.  ``source`` (the
    input folder) keeps the outputs of different inputs apart, and lets a
    restarted job find what an earlier run of the same job already wrote.
    The library version is part of the location, so a new version never
    resumes checkpoints or stored models written by an older one.
    """
    if base:
        return os.path.join(base, name)
    from tabrisk import __version__

    tag = "" if source is None else "/" + hashlib.sha1(f"{__version__}:{source}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tabrisk/out/{name}{tag}"


def _located(spark: SparkSession, path: str):
    """A Hadoop path and its file system, on any storage that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def file_status(spark: SparkSession, path: str):
    """The Hadoop status of a file or folder; None if there is none."""
    target, files = _located(spark, path)
    return files.getFileStatus(target) if files.exists(target) else None


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern."""
    target, files = _located(spark, pattern)
    return [status.getPath().toString() for status in files.globStatus(target) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that isn't taken."""
    start, files = _located(spark, source)
    if file_status(spark, target) is not None or not files.rename(start, _located(spark, target)[0]):
        raise OSError(f"{source} can't be moved to {target}")
