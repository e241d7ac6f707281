"""Session helpers: a tuned builder and the shared work folder."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tillroll.outputDir"

_local_dirs: dict[int, str] = {}
_lock = threading.Lock()


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillroll", driver_memory: str | None = None
) -> SparkSession:
    """Return a session configured the way the analyses expect.

    AQE stays on so joins can switch to broadcast only when the runtime size of
    a side is below the threshold, skewed join partitions are split, and small
    shuffle partitions are coalesced.  The UI is off.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting, a private temporary folder is
    created once per session; on a cluster a missing setting is an error,
    because machine-local folders are not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    with _lock:
        key = id(sc)
        if key not in _local_dirs:
            _local_dirs[key] = tempfile.mkdtemp(prefix="tillroll-")
            sc.setCheckpointDir(_local_dirs[key])
        return _local_dirs[key]


def output_dir(spark: SparkSession, name: str) -> str:
    """Stable folder for the output of job ``name``.

    ``spark.tillroll.outputDir`` wins when set; otherwise outputs live under
    the checkpoint folder, which is shared by the whole cluster.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_dir(spark)}/tillroll"
    return f"{base.rstrip('/')}/{name}"
