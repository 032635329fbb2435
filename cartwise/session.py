"""Session helpers: building a session and locating shared working storage.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate
tables need a folder every executor can reach.  On a cluster that folder is
named by ``spark.checkpoint.dir``; this module reads it from the session and
only invents a local one when the session runs in local mode and nothing is
configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cartwise", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, Arrow transfer, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir`` as the session was built, or None."""
    value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return value or spark.conf.get(CHECKPOINT_CONF, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is local,
    a fresh private folder is created and registered; on a cluster an unset
    value is an error, since a machine-local folder would not be visible to
    other executors.
    """
    sc = spark.sparkContext
    root = configured_checkpoint_dir(spark)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors")
    root = tempfile.mkdtemp(prefix="cartwise-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "work", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Kernels run by ``mapInPandas`` and ``applyInPandas`` refer to functions of
    this package; the package is zipped on the driver and distributed with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="cartwise-pyfiles-")
    zip_path = os.path.join(out_dir, "cartwise.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("cartwise", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)


def discard_at_exit(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table of this run when the application ends."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)


def freeze(df: DataFrame, name: str = "frozen") -> DataFrame:
    """Write ``df`` once to a new Parquet table under the checkpoint root and read it back.

    This cuts lineage like a reliable checkpoint but computes the input a
    single time, and the result survives the loss of any executor.  The known
    schema is passed to the reader, so reading back starts no inference job.  The
    table lasts as long as the application.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    discard_at_exit(spark, path)
    return read_written(spark, path, df)


def read_written(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """Read back a Parquet table this job just wrote from ``written``, with its schema."""
    return spark.read.schema(written.schema).parquet(path)
