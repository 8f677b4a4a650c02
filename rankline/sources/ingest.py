"""Loading accepted inbox deliveries as entry rows, and writing them idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankline.session import scratch_path
from rankline.sources.inbox import bind_records, parsed_deliveries
from rankline.sources.roles import ROLES
from rankline.sources.tables import read_table
from rankline.sources.validate import accepted_deliveries

ENTRY_COLUMNS = ("delivery_id", "list_name", "file_name", "edition", "record_no", *ROLES)
PARTITIONS = ("list_name", "edition", "file_name")


def ingest_inbox(inbox: DataFrame) -> DataFrame:
    """Entry rows of every delivery that validation does not reject."""
    return bind_records(accepted_deliveries(parsed_deliveries(inbox))).select(*ENTRY_COLUMNS)


def write_entries(entries: DataFrame, path: str) -> None:
    """Write entry rows partitioned by list, edition and file.

    With dynamic partition overwrite only the files present in ``entries`` are
    replaced, each as a whole.  Two files of one edition both stay, and a rerun
    after a stop rewrites the same partitions with the same rows.  Rows are
    first brought together by partition, so each gets few files.
    """
    (entries.hint("rebalance", *PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def ingest_inbox_at(spark, base_dir: str) -> DataFrame:
    """Write the accepted deliveries of the folder's inbox by list, edition and file; return the written rows."""
    entries = ingest_inbox(read_table(spark, base_dir, "inbox_files"))
    path = scratch_path(spark, "ingest_inbox")
    write_entries(entries, path)
    return spark.read.schema(entries.schema).parquet(path).select(*ENTRY_COLUMNS)
