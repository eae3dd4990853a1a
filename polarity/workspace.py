"""Where jobs keep models, splits, reports and stream checkpoints.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only a local session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one up for local sessions that lack it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="polarity-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return sc.getCheckpointDir()


def input_key(*paths: str) -> str:
    """A short stable name for a set of inputs, to keep their outputs apart."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'models', key, 'sentiment')``.

    The folder is the configured one itself, not the new one that Spark makes in it for
    each session's checkpoints, so later sessions find what earlier ones stored.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return "/".join([root.rstrip("/"), "polarity", *parts])
