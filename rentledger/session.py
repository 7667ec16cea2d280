"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; it is read from the session and must
be visible to every executor. ``ensure_checkpoint_dir`` sets one only when none
is set, as local tests do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None, app: str = "rentledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    ``shuffle_partitions`` is left as submitted unless given. On a cluster, size it so that
    one partition of the largest shuffle (receivables by month or key) stays within an
    executor's memory; AQE coalesces small partitions and splits skewed ones at run time.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application; an error when none is set."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return d


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/rentledger/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on whatever file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def run_concurrently(*tasks, max_workers: int | None = None) -> list:
    """Run independent Spark actions (writes of separate outputs) as concurrent jobs.

    Each task is a no-argument callable; results come back in task order and the
    first failure is raised. Spark schedules the jobs side by side, so small jobs
    fill executors that one small job alone would leave idle; large jobs simply
    share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers or min(8, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
