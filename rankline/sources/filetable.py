"""Tables that are kept up to date file by file.

A table holds the rows derived from many files.  Beside it, a log says which
version of each file the rows come from.  An update derives rows only for files
that are new or have another version, and replaces each of them as a whole.  A
file is logged after its rows are written, so an update that was stopped is
simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.session import checkpoint_dir, path_exists

LOG = "file_id bigint, version string, run int"


def update_files(path: str, wanted: DataFrame, build: Callable[[DataFrame], DataFrame], schema: str,
                 force: bool = False, grouped: bool = False) -> DataFrame:
    """Bring the table at ``path`` up to date and return its rows for the ``wanted`` files.

    ``wanted`` has one row per file: file_id and version (text that differs when
    the file does).  ``build`` gets the file_ids to derive anew and returns their
    rows; ``schema`` names its columns, file_id among them.  ``force`` derives all
    wanted files again.  ``grouped`` says that ``build`` leaves each file's rows in few
    partitions, so that they are written from there.
    """
    spark = wanted.sparkSession
    checkpoint_dir(spark)
    wanted = wanted.select("file_id", F.col("version").cast("string").alias("version")).checkpoint()
    run, todo = 1, wanted
    if path_exists(spark, f"{path}/log"):
        log = spark.read.schema(LOG).parquet(f"{path}/log")
        run = (log.agg(F.max("run")).first()[0] or 0) + 1
        held = log.groupBy("file_id").agg(F.max_by("version", "run").alias("version"))
        if not force:
            todo = wanted.join(held, ["file_id", "version"], "left_anti").checkpoint()
    if run == 1 or not todo.isEmpty():
        rows = build(todo.select("file_id")).join(F.broadcast(todo), "file_id")
        ((rows if grouped else rows.hint("rebalance", "file_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id")
         .parquet(f"{path}/rows"))
        todo.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{path}/log")
    rows = spark.read.schema(f"{schema}, version string").parquet(f"{path}/rows")
    return rows.join(F.broadcast(wanted), ["file_id", "version"], "left_semi").drop("version")
