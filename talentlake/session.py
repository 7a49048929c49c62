"""Session settings and the shared storage a job may use for intermediate data."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job in this library assumes.  Adaptive execution
#: re-plans joins and coalesces small shuffle partitions at run time, and its
#: skew handling splits partitions that a hot key (one employer, one
#: repository) makes much larger than the rest.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "talentlake",
                  shuffle_partitions: int | None = None,
                  max_partition_mb: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``shuffle_partitions`` should be sized so that one shuffle partition fits
    comfortably in an executor's memory at the target data volume; adaptive
    execution then merges partitions that turn out small.
    ``max_partition_mb`` caps how much of a file one scan task reads.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_mb:
        conf["spark.sql.files.maxPartitionBytes"] = f"{max_partition_mb}m"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session: ``spark.checkpoint.dir`` or the directory set
    with ``SparkContext.setCheckpointDir``.  When neither is set, a session on
    this machine alone uses a folder under its warehouse directory; on a cluster
    that is an error, since executors could not read each other's files.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every "
                               "executor can reach")
        conf = warehouse.rstrip("/") + "/_talentlake_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def lake_root(spark: SparkSession) -> str:
    """Root folder for tables written by the stage jobs.

    ``talentlake.lake.root`` wins when set; otherwise a folder under the shared
    checkpoint directory is used.
    """
    root = spark.conf.get("talentlake.lake.root", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/talentlake-lake"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    return f"{lake_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The data lands in the shared checkpoint folder, so a lost executor does not
    force a recomputation from the sources and later actions read the saved
    result instead of re-running the plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: Mapping[str, Callable[[], object]],
                     max_workers: int = 4) -> dict[str, object]:
    """Run independent actions (such as writes of unrelated tables) as concurrent
    Spark jobs and return their results by name.

    Small stages of one job leave most executor slots idle; submitting
    independent jobs together keeps the cluster busy.  The first failure is
    raised after all tasks have finished.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
