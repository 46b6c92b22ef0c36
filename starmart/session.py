"""Session settings and the storage locations jobs write to.

Jobs never pick machine-local folders.  Published tables go under the
warehouse root (``starmart.warehouse.dir`` if set, else Spark's
``spark.sql.warehouse.dir``); lineage cuts and streaming progress go under the
checkpoint root (``spark.checkpoint.dir`` if the cluster names one, else a
folder inside the warehouse root).  On a cluster both are shared storage.
"""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark import SparkContext
from pyspark.sql import SparkSession

WAREHOUSE_CONF = "starmart.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    root = (_conf(spark, WAREHOUSE_CONF) or _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")
    context = spark.sparkContext
    require_shared(context.master, root, lambda: _seen_by_tasks(context, context.applicationId, root))
    return root


def require_shared(master: str, root: str, shared: Callable[[], bool] = lambda: False) -> None:
    """Fail on a cluster that was given no warehouse, unless its machines share the folder that Spark takes by default."""
    local = root.startswith("file:") or "://" not in root
    if not master.startswith("local") and local and root.endswith("spark-warehouse") and not shared():
        raise ValueError(f"{root} is a folder of one machine; set {WAREHOUSE_CONF} to storage that the whole cluster shares")


@functools.cache
def _seen_by_tasks(context: SparkContext, application: str, root: str) -> bool:
    """Whether tasks find a file that the driver puts into the folder; looked up once per application."""
    folder = unquote(urlparse(root).path)
    os.makedirs(folder, exist_ok=True)
    with tempfile.NamedTemporaryFile(prefix="_shared-", dir=folder) as mark:
        tasks = context.defaultParallelism
        return all(context.parallelize([mark.name] * tasks, tasks).map(os.path.exists).collect())


def checkpoint_root(spark: SparkSession) -> str:
    root = _conf(spark, CHECKPOINT_CONF)
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable checkpoint folder for one job over given inputs, so a rerun resumes it."""
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}-{digest}"


def local_session(app: str = "starmart", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
