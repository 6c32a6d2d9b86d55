"""Session helpers: table loading and job-owned scratch locations.

Jobs that must materialise intermediate data (sinks, checkpoints, staged
merges) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors; a machine-local temporary directory
is only used when the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session.

    Raises when it is unset on a cluster; in local mode a temporary folder is
    created once per application and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[app]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_FALLBACK[app] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique location below the shared folder for one job run."""
    return f"{shared_root(spark)}/quarry/{purpose}-{uuid.uuid4().hex}"
