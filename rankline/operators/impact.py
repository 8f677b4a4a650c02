"""What a change of the detection rules would do to every edition's cohort, for review before it is adopted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.functions.text import growth_label
from rankline.operators.base import FILE_META, cohort_condition, keyed
from rankline.operators.labels import cpu_technology_condition
from rankline.session import checkpoint_dir, scratch_path
from rankline.sources.tables import ListData, load_list_data

DECIDING = ("processor_technology", "processor_generation")


def ruled_systems(data: ListData, old_rule: Column | None = None, new_rule: Column | None = None,
                  cells: tuple[str, ...] = DECIDING) -> DataFrame:
    """(file_id, server_key, old, new, record_no, <cells>): every system that either rule keeps.

    Rules are conditions on entries, where ``roles`` lists the file's columns.  By
    default the old one reads the processor generation, and the new one the
    processor technology where a file has it.  The cells are those of the first
    record kept; for a system that only one rule keeps, they made the difference.
    """
    old = cohort_condition() if old_rule is None else F.coalesce(old_rule, F.lit(False))
    new = cpu_technology_condition() if new_rule is None else F.coalesce(new_rule, F.lit(False))
    rows = keyed(data).withColumn("_old", old).withColumn("_new", new).where("_old or _new")
    return (rows.groupBy("file_id", "server_key")
            .agg(F.max("_old").alias("old"), F.max("_new").alias("new"), F.min(F.struct("record_no", *cells)).alias("first"))
            .select("file_id", "server_key", "old", "new", "first.*"))


def changed_systems(data: ListData, systems: DataFrame) -> DataFrame:
    """The systems among ``systems`` that the new rule would add to a cohort or remove from it."""
    changed = systems.where("old <> new").withColumn("change", F.when(F.col("new"), "gained").otherwise("lost"))
    return data.files.select(*FILE_META).join(changed.drop("old", "new"), "file_id")


def rule_change_impact(data: ListData, systems: DataFrame) -> DataFrame:
    """Cohort sizes, gains, losses and growth of every file under both rules; ``systems`` is from ``ruled_systems``."""
    counts = systems.groupBy("file_id").agg(
        F.count_if("old").alias("old_count"), F.count_if("new").alias("new_count"),
        F.count_if(F.expr("new and not old")).alias("gained"), F.count_if(F.expr("old and not new")).alias("lost"))
    order = Window.partitionBy("list_name").orderBy("edition_seq")
    files = (data.files.select(*FILE_META, "edition_seq").join(counts, "file_id", "left")
             .fillna(0, ["old_count", "new_count", "gained", "lost"]))
    growth = [growth_label(F.col(f"{rule}_count"), F.lag(f"{rule}_count").over(order))[1].alias(f"{rule}_growth_pct")
              for rule in ("old", "new")]
    return files.select(*FILE_META, "old_count", "new_count", "gained", "lost", *growth)


def rule_change_impact_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impact of the processor technology rule on the folder's cohorts; the systems it moves are written beside it."""
    data = load_list_data(spark, base_dir)
    checkpoint_dir(spark)
    systems = ruled_systems(data).checkpoint()
    changed_systems(data, systems).write.parquet(scratch_path(spark, "rule_change"))
    return rule_change_impact(data, systems)
