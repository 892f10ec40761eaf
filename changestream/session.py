"""Session settings the operators rely on, and where jobs keep their files.

Payload parsing must let a repeated JSON field keep its last value, which in
Spark is a SQL option rather than a function argument, so every job calls
:func:`prepare` on the session it is given.  Nothing here depends on the
session time zone: all window arithmetic is done on epoch microseconds.

Streaming checkpoints, sinks and versioned tables live under the shared
folder named by ``spark.checkpoint.dir``.  That folder must be visible to
every executor and survive executor loss, so on a cluster it has to be set
by whoever starts the session; only a local session gets a private folder
when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL options that payload parsing depends on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local session
    a fresh private folder is created and registered as the checkpoint
    directory; on a cluster an unset value is an error, because a folder
    local to the driver would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="changestream-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/changestream/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
