"""How many systems groups of editions have in common, from one small stored summary per edition file.

A summary is a theta sketch of the file's server keys: a fixed-size sample of
their hashes.  Sketches can be united and intersected, so any two groups of files
can be compared without reading an entry again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.operators.base import with_server_key
from rankline.session import folder_path
from rankline.sources.filetable import update_files
from rankline.sources.tables import catalog_files, read_table

# A sketch keeps up to 2 ** 14 hashes (128 KB).  Estimates are exact below that, and mostly within 1 % of the union above.
LOG_HASHES = 14


def edition_summaries(edition_files: DataFrame, list_rows: DataFrame, out_dir: str, force: bool = False) -> DataFrame:
    """(file_id, summary): the sketch of every catalogued file, kept under ``out_dir``.

    Only new and changed files are read.  A file without records has an empty sketch.
    """
    files = catalog_files(edition_files).select("file_id", "roles")

    def build(todo: DataFrame) -> DataFrame:
        rows = files.join(todo, "file_id").join(list_rows, "file_id", "left")
        key = F.when(F.col("record_no").isNotNull(), F.xxhash64("server_key"))
        return with_server_key(rows).groupBy("file_id").agg(F.theta_sketch_agg(key, LOG_HASHES).alias("summary"))

    version = F.concat_ws("@", F.col("delivered_at").cast("string"), "checksum")
    return update_files(f"{out_dir}/summaries", edition_files.select("file_id", version.alias("version")), build,
                        "file_id bigint, summary binary", force)


def shared_systems(groups: DataFrame, summaries: DataFrame) -> DataFrame:
    """Estimated sizes of every two groups of a list's files, of their intersection and of their union.

    ``groups`` has a row (list_name, part, file_id) for each file of a group; a file
    may belong to several.
    """
    sets = (groups.join(summaries, "file_id").groupBy("list_name", "part")
            .agg(F.theta_union_agg("summary", LOG_HASHES).alias("s")))
    a, b = (sets.select("list_name", F.col("part").alias(f"part_{x}"), F.col("s").alias(x)) for x in "ab")
    size = {"systems_a": F.col("a"), "systems_b": F.col("b"), "in_both": F.theta_intersection("a", "b"),
            "in_either": F.theta_union("a", "b", F.lit(LOG_HASHES))}
    return a.join(b, "list_name").where("part_a < part_b").select(
        "list_name", "part_a", "part_b", *[F.theta_sketch_estimate(s).cast("double").alias(name) for name, s in size.items()])


def shared_by_year(edition_files: DataFrame, summaries: DataFrame) -> DataFrame:
    """Systems that each two calendar years of a list have in common; a year's set holds those of all its editions."""
    years = catalog_files(edition_files).select("list_name", F.floor(F.col("edition") / 100).cast("int").alias("part"), "file_id")
    return (shared_systems(years, summaries)
            .withColumnsRenamed({"part_a": "year_a", "part_b": "year_b"}))


def edition_sketches_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared systems by year from the folder's summaries, which are kept between runs."""
    files = read_table(spark, base_dir, "edition_files")
    return shared_by_year(files, edition_summaries(files, read_table(spark, base_dir, "list_rows"),
                                                   folder_path(spark, "summaries", base_dir)))
