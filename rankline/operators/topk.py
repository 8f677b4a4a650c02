"""Top-k tables: best-ranked entries per file and the largest groups per list.

Ties are broken explicitly: counts descending then label ascending; ranks
ascending (unparsable last) then record position.  Per-file top-n uses a
``row_number``/``dense_rank`` filter, which Spark plans as a group limit before
the shuffle, so only n rows per file and task cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.functions.text import build_year as build_year_expr
from rankline.functions.text import col, decimal_value, is_missing
from rankline.operators.base import has
from rankline.operators.counts import interconnect_counts, year_interconnect_counts
from rankline.operators.labels import accelerator_vendor_col, cpu_technology_condition
from rankline.sources.tables import ListData, load_list_data

R = rules.DEFAULT_REFERENCE_YEAR
S = rules.DEFAULT_SPAN


def ranked(counts: DataFrame, label: str, n: int | None, by: str = "list_name") -> DataFrame:
    """Number groups per ``by`` by count descending, then label; keep the first n."""
    w = Window.partitionBy(by).orderBy(F.desc("server_count"), F.asc(label))
    out = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return out if n is None else out.where(F.col("position") <= n)


def rank_value():
    """The rank cell as a number; null when missing, unparsable or absent."""
    return F.when(has("rank"), decimal_value("rank"))


def best_ranked(rows: DataFrame, n: int, partition: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """The first n distinct records per partition by (rank_value asc nulls last, record_no).

    Replayed copies tie exactly on the order key, so a ``dense_rank`` keeps
    them together and a final distinct removes them.
    """
    order = Window.partitionBy(*partition).orderBy(F.asc_nulls_last("rank_value"), F.asc("record_no"))
    limited = (rows.withColumn("_r", F.dense_rank().over(order)).where(F.col("_r") <= n)
               .drop("_r").dropDuplicates([*partition, "record_no"]))
    return limited.withColumn("position", F.row_number().over(order).cast("int"))


def top_by_rank(data: ListData, n: int = 10) -> DataFrame:
    """Per file, the n entries with the best numeric rank."""
    rows = data.entries().select("file_id", "record_no", "list_name", rank_value().alias("rank_value"))
    return best_ranked(rows, n).select("file_id", "record_no", "list_name", "position", "rank_value")


def ranked_interconnects(data: ListData) -> DataFrame:
    """Per list, all interconnect groups of its latest file's cohort, by falling count."""
    return ranked(interconnect_counts(data.latest()), "interconnect_family", None).select("list_name", "position", "interconnect_family",
                                                             "server_count")


def top_year_interconnects(data: ListData, reference_year: int = R, span: int = S, n: int = 20) -> DataFrame:
    """Per list, the n largest (build year, interconnect) pairs of its latest window cohort."""
    return ranked(year_interconnect_counts(data.latest(), reference_year, span), "combo_label", n).select("list_name", "position", F.col("build_year").cast("int"),
                                                  "interconnect_family", "combo_label", "server_count")


def _display(c: str):
    return F.when(has(c) & ~is_missing(c), col(c)).otherwise(F.lit(""))


def top_systems(data: ListData, n: int = 10) -> DataFrame:
    """Two display tables per list's latest file: best-ranked AMD systems by CPU and by accelerator."""
    latest = data.latest().entries()
    cpu = latest.where(cpu_technology_condition()).withColumn("table", F.lit("cpu"))
    acc = (latest.where(has("accelerator") & (accelerator_vendor_col() == "AMD"))
           .withColumn("table", F.lit("accelerator")))
    rows = cpu.unionByName(acc).withColumn("rank_value", rank_value())
    top = best_ranked(rows, n, ("list_name", "table"))
    rank_text = F.when(F.col("rank_value").isNotNull() & (F.col("rank_value") % 1 == 0),
                       F.expr("coalesce(string(try_cast(rank_value AS decimal(38,0))), string(rank_value))")).otherwise(F.lit(""))
    year = build_year_expr("year")
    return top.select("list_name", "table", "position", rank_text.alias("rank"),
                      _display("name").alias("name"), _display("manufacturer").alias("manufacturer"),
                      _display("country").alias("country"),
                      F.coalesce(year.cast("string"), F.lit("")).alias("year"),
                      _display("processor").alias("processor"), _display("accelerator").alias("accelerator"))


def top_by_rank_at(spark, base_dir: str) -> DataFrame:
    return top_by_rank(load_list_data(spark, base_dir))


def ranked_interconnects_at(spark, base_dir: str) -> DataFrame:
    return ranked_interconnects(load_list_data(spark, base_dir))


def top_year_interconnects_at(spark, base_dir: str) -> DataFrame:
    return top_year_interconnects(load_list_data(spark, base_dir))


def top_systems_at(spark, base_dir: str) -> DataFrame:
    return top_systems(load_list_data(spark, base_dir))
