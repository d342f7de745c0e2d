"""Where jobs keep what they materialise: checkpoints and written outputs.

Jobs that must cut lineage (dense ids, iterative clustering) use reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``;
jobs that write tables write under an output root.  Both are read from the
session.  Where no checkpoint folder is set, one under the warehouse folder is
used, which all executors share.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "cinesift.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only where there is none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``cinesift.output.dir`` or beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/cinesift-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the output root for one run of one job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder that every run of one job over one input folder shares."""
    return f"{output_root(spark)}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:32]}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` so later stages see fixed partitions and values."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back.

    Unlike a checkpoint, the result is an ordinary file scan: Spark knows its
    true size and reads only the columns asked for.  ``options`` go to the writer.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/stored-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
