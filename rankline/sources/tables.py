"""Loading of the edition catalog and entry rows, and the editions dimension.

``ListData`` is the input of every operator: ``files`` has one row per edition
file (catalogued or merged from deliveries) and ``rows`` one row per record as
delivered, with one string column per role.  Replayed loads may repeat a record
(same ``file_id`` and ``record_no``, equal cells); operators count it once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.functions.text import edition_key
from rankline.sources.roles import ROLES, bound_roles

FILE_COLUMNS = ("file_id", "list_name", "file_name", "edition", "edition_seq", "prev_file_id",
                "prev_file_name", "next_file_id", "is_latest", "roles")


@dataclass(frozen=True)
class ListData:
    """Edition files and their entry rows.

    files: file_id, list_name, file_name, edition, edition_seq, prev_file_id,
           prev_file_name, next_file_id, is_latest, roles (array of bound roles)
    rows:  file_id, record_no and one string column per role
    """

    files: DataFrame
    rows: DataFrame
    # Optional precomputed first records (file_id, server_key, record_no and every
    # role): of all rows, and of the rows passing the cohort rule; and the records
    # with an AMD accelerator (file_id, server_key, record_no, year).  Jobs that
    # derive many datasets write them once; operators then scan them instead of
    # deduplicating or matching the rows again.
    firsts: DataFrame | None = None
    cohort_firsts: DataFrame | None = None
    gpu_records: DataFrame | None = None
    # Optional tallies of a whole run: numbers of systems by file and every label that
    # count tables group by, of the cohort and of all systems (see
    # ``rankline.operators.counts.tallied``).
    cohort_tally: DataFrame | None = None
    system_tally: DataFrame | None = None

    def has(self, role: str):
        """Column: the file of the row has ``role`` (needs ``roles`` in scope)."""
        return F.array_contains(F.col("roles"), role)

    def latest(self) -> ListData:
        """Only the latest file of each list, so that no other file's rows are deduplicated."""
        return replace(self, files=self.files.where("is_latest"))

    def entries(self) -> DataFrame:
        """Rows joined with their file's list, edition, order and roles.

        The file table is small next to the rows; AQE broadcasts it when its
        runtime size is under the broadcast threshold and shuffles on
        ``file_id`` otherwise.
        """
        return self.rows.join(self.files, "file_id")

    def records(self) -> DataFrame:
        """Entries with exact replays removed: one row per (file_id, record_no).

        Replays are exact copies, so a distinct over all cells removes them.
        """
        return self.rows.distinct().join(self.files, "file_id")


def order_files(files: DataFrame) -> DataFrame:
    """Add edition order within each list: seq, previous and next file, latest flag.

    Files are ordered by (edition, file_name); files with equal editions stay
    separate and consecutive.
    """
    w = Window.partitionBy("list_name").orderBy("edition", "file_name", "file_id")
    wall = Window.partitionBy("list_name")
    return (files
            .withColumn("edition_seq", F.row_number().over(w).cast("int"))
            .withColumn("prev_file_id", F.lag("file_id").over(w))
            .withColumn("prev_file_name", F.lag("file_name").over(w))
            .withColumn("next_file_id", F.lead("file_id").over(w))
            .withColumn("is_latest", F.col("edition_seq") == F.count(F.lit(1)).over(wall)))


def catalog_files(edition_files: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """The editions dimension of a catalog table (file_id, list_name, file_name, header).

    ``overrides`` maps a role to an exact header text that binds it (see
    ``rankline.sources.roles.header_role``).
    """
    base = edition_files.select(
        "file_id", "list_name", "file_name",
        edition_key("file_name").alias("edition"),
        bound_roles("header", overrides).alias("roles"))
    return order_files(base).select(*FILE_COLUMNS)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_list_data(spark: SparkSession, base_dir: str, overrides: dict[str, str] | None = None) -> ListData:
    """Catalog and entry rows from ``edition_files`` and ``list_rows`` tables in a folder."""
    files = catalog_files(read_table(spark, base_dir, "edition_files"), overrides)
    rows = read_table(spark, base_dir, "list_rows").select("file_id", "record_no", *ROLES)
    return ListData(files=files, rows=rows)


__all__ = ["ListData", "ROLES", "FILE_COLUMNS", "catalog_files", "order_files", "load_list_data",
           "read_table"]
