"""Session settings and the shared work folder.

Streaming jobs need checkpoint and output folders that every executor can reach. They
live under the folder the cluster names in ``spark.checkpoint.dir``; this module only
reads that setting, it never invents a machine-local one.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and partition counts at run time
# and splits skewed shuffle partitions; RocksDB keeps large streaming state off-heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder, cutting the plan's lineage.

    If the context has no checkpoint directory yet, the session's
    ``spark.checkpoint.dir`` is applied to it first.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/driftwood-rdd")
    return df.checkpoint(eager=eager)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s executors.

    Operators that run Python on executors call this first. The package is zipped once
    per SparkContext into the shared checkpoint folder and added with ``addPyFile``, so
    it works whether or not the executors have it installed. Without a shared folder
    nothing is shipped and the executors must have the package installed.
    """
    sc = spark.sparkContext
    if getattr(sc, "_driftwood_shipped", False):
        return
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return
    package_dir = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package_dir.rglob("*")):
            if path.suffix in (".py", ".sql"):
                archive.write(path, path.relative_to(package_dir.parent).as_posix())
    target = f"{work_dir(spark, 'package')}/driftwood.zip"
    jvm = sc._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
    out = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(hadoop_path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._driftwood_shipped = True


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/driftwood/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
