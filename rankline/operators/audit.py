"""Entries that contradict themselves or the edition before, found before a report uses their cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.functions.text import build_year, decimal_value
from rankline.operators.base import all_firsts, has
from rankline.operators.labels import accelerator_vendor_col
from rankline.sources.tables import ListData, load_list_data

PROBLEM = ("file_id", "record_no", "list_name", "edition", "problem", "value")


def _number(role: str) -> Column:
    """The cell as a finite number, else null."""
    number = decimal_value(role)
    return F.when(F.abs(number) < float("inf"), number)


def _found(df: DataFrame, checks: dict[str, tuple[Column, str]]) -> DataFrame:
    """One row per record and check that holds, with the cell in question; a null condition doesn't hold."""
    hits = [F.when(condition, F.struct(F.lit(name).alias("problem"), F.col(cell).alias("value")))
            for name, (condition, cell) in checks.items()]
    return df.select("file_id", "record_no", "list_name", "edition", F.inline(F.array_compact(F.array(*hits)))).select(*PROBLEM)


def self_contradictions(data: ListData) -> DataFrame:
    """Problems that a record shows by itself.

    Conditions are evaluated while the rows are scanned; only the few hits are
    shuffled, to count replayed records once.
    """
    year = build_year("year")
    return _found(data.entries(), {
        "rmax_above_rpeak": (_number("rmax") > _number("rpeak"), "rmax"),
        "accelerator_cores_above_total": (_number("accelerator_cores") > _number("total_cores"), "accelerator_cores"),
        "cores_without_accelerator": (has("accelerator") & (_number("accelerator_cores") > 0)
                                      & (accelerator_vendor_col() == rules.ACCELERATOR_VENDOR_NONE), "accelerator_cores"),
        "built_after_edition": ((F.col("edition") != 0) & (year > F.floor(F.col("edition") / 100)), "year"),
    }).distinct()


def broken_continuity(data: ListData) -> DataFrame:
    """Systems whose build year changed since the list's previous file, or whose previous rank isn't the rank there.

    Only systems with an id are compared.  A system's records of all editions
    meet in one window, which holds at most one row per file of its list.
    """
    by_id = ListData(files=data.files.where(has("system_id")), rows=data.rows, firsts=data.firsts)
    firsts = all_firsts(by_id, ["year", "rank", "previous_rank"]).where("server_key <> 'nan'")
    systems = by_id.files.select("file_id", "list_name", "edition", "edition_seq").join(firsts, "file_id")
    earlier = F.lag(F.struct("edition_seq", "edition", build_year("year").alias("built"), _number("rank").alias("rank"))).over(
        Window.partitionBy("list_name", "server_key").orderBy("edition_seq"))
    step = F.col("edition") - F.col("earlier.edition")
    # From June to November of a year, or from November to the next June.
    adjacent = (F.col("edition") % 100 == 11) & (step == 5) | (F.col("edition") % 100 == 6) & (step == 95)
    return _found(systems.withColumn("earlier", earlier).where("earlier.edition_seq = edition_seq - 1"), {
        "build_year_changed": (build_year("year") != F.col("earlier.built"), "year"),
        "previous_rank_wrong": (adjacent & (_number("previous_rank") != F.col("earlier.rank")), "previous_rank"),
    })


def entry_audit(data: ListData) -> DataFrame:
    """One row per record and problem: file_id, record_no, list_name, edition, problem, value (the cell as delivered).

    Missing cells and cells that are no finite numbers never make a problem.
    """
    return self_contradictions(data).unionByName(broken_continuity(data))


def entry_audit_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return entry_audit(load_list_data(spark, base_dir))
