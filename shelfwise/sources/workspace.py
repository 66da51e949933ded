"""Where jobs put the tables they write.

Jobs write into the shared folder named by ``spark.shelfwise.outputDir`` or,
when that is unset, a ``shelfwise`` folder under the session's checkpoint
directory (``spark.checkpoint.dir``). Each run takes a fresh sub-folder, so a
retried or concurrent run never overwrites another run's tables. Only a local
session may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shelfwise.outputDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set only for local sessions."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/shelfwise"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the output folder and read it back.

    This cuts the lineage of long plans and lets several later steps share one
    computed result (a reliable checkpoint that computes the plan only once).
    """
    spark = df.sparkSession
    path = f"{output_root(spark)}/stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
