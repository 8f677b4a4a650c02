"""Incremental versions of the main measures over a stream of entry rows.

Entry rows arrive as a file stream in any order, replays included.  Each query
keeps its state in Spark's state store and writes the changed aggregates of every
micro-batch to an upsert table: batch ``N`` goes to ``<sink>/batch_id=N`` with
overwrite, so a batch replayed after a failure replaces its own output and
never doubles it.  The current value of a key is its row from the highest
batch.  Checkpoints live under the session's checkpoint folder, so a restarted
query resumes from its last committed batch.

The state doesn't depend on the file catalog.  It holds the first record for every
combination of the cells that server keys are made of, and the catalog is joined to
the result.  So rows may arrive before their file is catalogued, and a file that is
catalogued late changes the order of editions at once.

Once many batches have been written, their current values are stored as a snapshot,
and older batches are no longer read.  They may then be deleted.

* stream_cohort_manifest: distinct cohort keys per file.
* stream_edition_transitions: first cohort record per (file, key), whose build
  year may change when a lower record number arrives late.
* stream_first_appearances: earliest file per (list, key), in edition order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.functions.text import build_year as build_year_expr
from rankline.operators.base import FILE_META, cohort_condition, first_records, window_bounds, with_server_key
from rankline.operators.transitions import _counts, _flags_per_key
from rankline.session import path_exists, stable_path, subfolders
from rankline.sources.roles import ROLES
from rankline.sources.tables import ListData, catalog_files, read_table

# The cells that a server key can be made of; the header of the file decides which of them count.
KEY_CELLS = ("system_id", "site_id", "name")
SNAPSHOT_BATCHES = 32


def stream_source(path: str) -> str:
    """A path a file stream can read: a folder as is; a single file through a glob matching only it."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    return path[:-1] + "[" + path[-1] + "]" if path.endswith(".parquet") else path


def read_rows_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Entry rows of ``path`` (a folder or a Parquet file) as a stream."""
    schema = spark.read.parquet(path).select("file_id", "record_no", *ROLES).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def _state_dir(spark: SparkSession, name: str, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    return stable_path(spark, "streams", name, tag)


def run_upsert_stream(aggregated: DataFrame, state_dir: str) -> None:
    """Run an update-mode aggregation until its input is drained, writing each batch to the upsert table."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/sink/batch_id={batch_id}")

    query = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def current_values(spark: SparkSession, state_dir: str, keys: list[str], value: str, schema: str,
                   snapshot_batches: int = SNAPSHOT_BATCHES) -> DataFrame:
    """The latest ``value`` per key, from the last snapshot and the batches after it.

    If these are ``snapshot_batches`` or more, a new snapshot is written first.
    """
    batches = [int(name.split("=")[1]) for name in subfolders(spark, f"{state_dir}/sink")]
    if not batches:
        return spark.createDataFrame([], schema)
    taken = [int(name) for name in subfolders(spark, f"{state_dir}/snapshots")
             if path_exists(spark, f"{state_dir}/snapshots/{name}/_SUCCESS")]
    upto = max(taken, default=-1)
    table = (spark.read.schema(f"{schema}, batch_id int").parquet(f"{state_dir}/sink")
             .where(F.col("batch_id") > upto))
    if taken:
        table = table.unionByName(spark.read.schema(schema).parquet(f"{state_dir}/snapshots/{upto}")
                                  .withColumn("batch_id", F.lit(upto)))
    latest = table.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
    if sum(b > upto for b in batches) < snapshot_batches:
        return latest
    path = f"{state_dir}/snapshots/{max(batches)}"
    latest.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _first_entries(spark: SparkSession, rows: DataFrame, name: str, rows_path: str, cells: str = "") -> DataFrame:
    """(file_id, record_no, cells, key cells) of the first record for each combination of key cells in a file.

    Records without any key cell stay apart, as their number may be their key.
    """
    lone = F.when(F.coalesce(*KEY_CELLS).isNull(), F.col("record_no")).alias("lone_record")
    keys = ["file_id", *KEY_CELLS, "lone_record"]
    first = (rows.select("*", lone).groupBy(*keys)
             .agg(F.min(F.struct("record_no", *cells.split())).alias("first")))
    state_dir = _state_dir(spark, name, rows_path)
    run_upsert_stream(first, state_dir)
    schema = ("file_id bigint, system_id string, site_id string, name string, lone_record int, first struct<"
              + ", ".join(["record_no: int", *[f"{c}: string" for c in cells.split()]]) + ">")
    return current_values(spark, state_dir, keys, "first", schema).select("file_id", *KEY_CELLS, "first.*")


def stream_cohort_manifest(spark: SparkSession, edition_files: DataFrame, rows_path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Cohort size per catalogued file, maintained over a stream of entry rows."""
    files = catalog_files(edition_files)
    rows = read_rows_stream(spark, rows_path, max_files_per_trigger).where(cohort_condition())
    members = with_server_key(_first_entries(spark, rows, "cohort_keys", rows_path).join(files, "file_id"))
    sizes = (members.select("file_id", "server_key").distinct().groupBy("file_id")
             .agg(F.count(F.lit(1)).alias("amd_server_count")))
    return (files.select(*FILE_META).join(sizes, "file_id", "left")
            .withColumn("amd_server_count", F.coalesce("amd_server_count", F.lit(0)).cast("long")))


def stream_edition_transitions(spark: SparkSession, edition_files: DataFrame, rows_path: str,
                               reference_year: int = rules.DEFAULT_REFERENCE_YEAR, span: int = rules.DEFAULT_SPAN,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Cohort churn between consecutive editions, maintained over a stream of entry rows."""
    files = catalog_files(edition_files)
    rows = read_rows_stream(spark, rows_path, max_files_per_trigger).where(cohort_condition())
    entries = _first_entries(spark, rows, "cohort_years", rows_path, "year").join(files, "file_id")
    lo, hi = window_bounds(reference_year, span)
    members = (first_records(with_server_key(entries), ["year"])
               .select("file_id", "server_key", build_year_expr("year").alias("build_year"))
               .where(F.col("build_year").between(lo, hi)))
    data = ListData(files=files, rows=rows)
    counts = _counts(_flags_per_key(data, members))
    pairs = files.select(F.col("file_id").alias("current_file_id"), "list_name",
                         F.col("prev_file_id").alias("previous_file_id"))
    return pairs.join(counts, "current_file_id").select(
        "list_name", "previous_file_id", "current_file_id", F.col("build_year").cast("int"), "previous_count",
        "current_count", "added", "dropped", "net_change")


def stream_first_appearances(spark: SparkSession, edition_files: DataFrame, rows_path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Earliest file (in edition order) holding each system of each list, over a stream."""
    files = catalog_files(edition_files)
    rows = read_rows_stream(spark, rows_path, max_files_per_trigger)
    entries = with_server_key(_first_entries(spark, rows, "first_entries", rows_path).join(files, "file_id"))
    first = (entries.groupBy("list_name", "server_key")
             .agg(F.min(F.struct("edition_seq", "file_id", "edition", "record_no")).alias("first")))
    return first.select("list_name", "server_key", F.col("first.file_id").alias("first_file_id"),
                        F.col("first.edition").alias("first_edition"),
                        F.col("first.record_no").alias("first_record_no"))


def stream_cohort_manifest_at(spark, base_dir: str) -> DataFrame:
    return stream_cohort_manifest(spark, read_table(spark, base_dir, "edition_files"),
                                  f"{base_dir.rstrip('/')}/list_rows.parquet")


def stream_edition_transitions_at(spark, base_dir: str) -> DataFrame:
    return stream_edition_transitions(spark, read_table(spark, base_dir, "edition_files"),
                                      f"{base_dir.rstrip('/')}/list_rows.parquet")


def stream_first_appearances_at(spark, base_dir: str) -> DataFrame:
    return stream_first_appearances(spark, read_table(spark, base_dir, "edition_files"),
                                    f"{base_dir.rstrip('/')}/list_rows.parquet")
