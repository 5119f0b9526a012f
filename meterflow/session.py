"""Spark session settings for the pipeline, and the shared work folder.

Jobs that write scratch tables or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
by every executor, so a job survives the loss of any of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "meterflow", master: str | None = None, **conf) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``, else from the SparkContext's
    checkpoint directory. Raises when neither is set: a machine-local
    temporary folder would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running this job"
        )
    # The context's directory is a subfolder Spark made under the one it was
    # given; setting it again would nest a new subfolder on every call.
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/meterflow/{job}/{uuid.uuid4().hex}"


def pinned(rows: DataFrame) -> DataFrame:
    """``rows`` stored once in the shared work folder, so that every later step reads the same ones.

    Unlike those of a checkpoint the files are compressed, and each step reads
    only the columns it uses. Like a checkpoint's they are left for the owner to remove.
    """
    path = new_work_dir(rows.sparkSession, "pinned")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list folders of many small files in a few tasks per core.

    By default Spark runs a task for each file or folder it lists, up to
    10,000, which takes far longer than the listing itself. A lower setting is kept.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(key)) > few:
        spark.conf.set(key, str(few))
