"""Session helpers: shared folders for outputs and checkpoints.

Jobs never invent machine-local folders. Outputs go under the folder named by
``spark.gridfleet.output.dir`` when it is set, else under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.gridfleet.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session was started with."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: start the session with spark.checkpoint.dir set"
        )
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, text files and stream state."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/gridfleet-output"


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job, so reruns never overwrite a table being read."""
    return f"{output_root(spark)}/{name}/run-{run_id or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for listing and renaming shared folders."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder in one step; fails if ``target`` exists, where a plain rename may move into it."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = fs.Path(target)
    context = fs.FileContext.getFileContext(place.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    context.rename(fs.Path(source), place, no_options)
