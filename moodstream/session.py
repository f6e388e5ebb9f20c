"""Session helpers: a local session for tests and tools, and the job work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark import SparkContext
from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "moodstream") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _context_folder(sc: SparkContext) -> str | None:
    """The folder that the context checkpoints to, once it is set."""
    folder = sc._jsc.sc().getCheckpointDir()
    return folder.get() if folder.isDefined() else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder, and made the
    context's checkpoint folder if it is not yet.  Only a local-mode session without
    either gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = _context_folder(sc)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="moodstream-"))
        current = _context_folder(sc)
    return root or current


def job_dir(spark: SparkSession, job: str, source: str, **parameters: object) -> str:
    """A stable folder for one job over one input, under the checkpoint root.

    Running the same job on the same input again resumes from its checkpoint, also with a
    newer version of this library.  Another input, or other values of the parameters that
    affect the result, get a folder of their own.
    """
    place = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(repr((place, sorted(parameters.items()))).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{digest}"
