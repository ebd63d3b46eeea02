"""Session-level settings the jobs depend on: the shared work folder and sane defaults."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (an HDFS, S3 or other shared path).
    When the session has none (a local test session), a private folder is created and
    registered so that checkpoints and written tables still have a home.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_FALLBACK.get(spark.sparkContext.applicationId)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="delaylens-")
        _LOCAL_FALLBACK[spark.sparkContext.applicationId] = path
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd-checkpoints")
    return path.rstrip("/")


# Private folders of local sessions started without spark.checkpoint.dir, per application.
_LOCAL_FALLBACK: dict[str, str] = {}

# Optional session setting that separates model artifacts of otherwise identical runs,
# for example to time a cold run.
MODEL_TAG_CONF = "spark.delaylens.modelTag"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_dir(spark)}/delaylens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. Without a scheme, it lies on the default file system of the session."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
