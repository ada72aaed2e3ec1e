"""Where jobs keep the files they write.

Jobs that store side tables, exports, models or streaming progress write below
the folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
every executor reaches).  Each run takes a fresh sub-folder, so nothing has to
be cleaned before a run and concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/roadlens/{name}/{uuid.uuid4().hex}"
