"""Small builders for inline test inputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rankline.sources.roles import ROLES
from rankline.sources.tables import ListData, catalog_files

FILES_SCHEMA = ("file_id bigint, list_name string, file_name string, file_format string, header array<string>, "
                "delivered_at timestamp, size_bytes bigint, checksum string")
ROWS_SCHEMA = "file_id bigint, record_no int, " + ", ".join(f"{r} string" for r in ROLES)


def edition(file_id: int, list_name: str, file_name: str, header: list[str]) -> tuple:
    import datetime as dt
    return (file_id, list_name, file_name, "csv", header, dt.datetime(2026, 1, 1), 0, "0")


def record(file_id: int, record_no: int, **cells) -> tuple:
    return (file_id, record_no, *[cells.get(r) for r in ROLES])


def list_data(spark: SparkSession, files: list[tuple], rows: list[tuple]) -> ListData:
    ef = spark.createDataFrame(files, FILES_SCHEMA)
    lr = spark.createDataFrame(rows, ROWS_SCHEMA)
    return ListData(files=catalog_files(ef), rows=lr)


def tables(spark: SparkSession, files: list[tuple], rows: list[tuple]):
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA)


def shuffles_of(df, column: str) -> int:
    """How many shuffles of the plan carry ``column``, if no table is small enough to be broadcast for its size."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(df.select("*")._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    nodes = [node for node in plan.split("\n\n") if ") Exchange" in node.strip().split("\n")[0]]
    return sum(f"{column}#" in node for node in nodes)


def rows_of(df, *cols, sort=True):
    out = [tuple(r[c] for c in cols) for r in df.collect()] if cols else [tuple(r) for r in df.collect()]
    return sorted(out, key=repr) if sort else out
