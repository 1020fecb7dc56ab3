"""Typed scans of the stored tables and work folders for job outputs.

Tables live as one Parquet dataset per name under a base folder
(``<base>/<name>.parquet``). Each read applies the fixed schema from
:mod:`cartelera.schemas`, so Parquet column pruning and filter pushdown
reach the scan and nothing is inferred.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartelera import schemas


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on.

    Calendar days of the logs are UTC days, so the session time zone is UTC.
    Local (UTC-3) dates are computed with explicit offsets, never from the
    session zone. JSON bodies may repeat a key; the last one counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base`` with its fixed schema."""
    prepare_session(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` or the session's checkpoint folder. A local session without
    either gets a fresh temporary folder; on a cluster that would be one machine's own disk, so there
    the setting is required.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    current = context._jsc.sc().getCheckpointDir()
    if not configured and current.isDefined():
        return current.get()
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="cartelera-")
    if current.isEmpty():
        context.setCheckpointDir(configured)
    return configured


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's outputs."""
    path = f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a scan of it.

    For results that several later steps read: lineage ends here, so lost executors cost no
    recomputation, and each reader prunes columns and filters as from any table.
    """
    spark = df.sparkSession
    path = f"{new_output_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
