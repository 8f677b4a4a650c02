"""Summaries of editions and reviews before a change, on lists made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import edition, list_data, record, rows_of, tables
from rankline.operators import impact, sketches, trends
from rankline.sources.tables import load_list_data

HEADER = ["System ID", "Processor Generation", "Processor Technology"]


def test_summaries_of_years(spark, tmp_path):
    files = [edition(i, "l", f"l_{e}.csv", HEADER) for i, e in enumerate((202006, 202011, 202106, 202206), 1)]
    rows = [record(f, n, system_id=str(k)) for f, keys in ((1, (1, 2, 3)), (2, ("2.0", 4, 4)), (3, (3, 4, 5, None)))
            for n, k in enumerate(keys, 1)]
    ef, lr = tables(spark, files, rows)
    got = sketches.shared_by_year(ef, sketches.edition_summaries(ef, lr, str(tmp_path)))
    want = [("l", 2020, 2021, 4.0, 4.0, 2.0, 6.0), ("l", 2020, 2022, 4.0, 0.0, 0.0, 4.0), ("l", 2021, 2022, 4.0, 0.0, 0.0, 4.0)]
    assert rows_of(got) == want
    # A replaced file changes its own summary; the others aren't derived again.
    changed = ef.withColumn("checksum", F.when(F.col("file_id") == 4, F.lit("new")).otherwise(F.col("checksum")))
    again = sketches.edition_summaries(changed, lr.where("false").union(lr.where("file_id = 3").withColumn("file_id", F.lit(4))),
                                       str(tmp_path))
    assert rows_of(sketches.shared_by_year(changed, again)) == [
        want[0], ("l", 2020, 2022, 4.0, 4.0, 2.0, 6.0), ("l", 2021, 2022, 4.0, 4.0, 4.0, 4.0)]


def test_estimates_stay_close_for_large_groups(spark):
    keys = spark.range(300_000).select((F.col("id") % 2).alias("file_id"), F.xxhash64(F.floor(F.col("id") / 3)).alias("key"))
    summaries = keys.groupBy("file_id").agg(F.theta_sketch_agg("key", sketches.LOG_HASHES).alias("summary"))
    groups = spark.createDataFrame([("l", 1, 0), ("l", 2, 1)], "list_name string, part int, file_id long")
    row = sketches.shared_systems(groups, summaries).first()
    exact = keys.groupBy("key").agg(F.count_distinct("file_id").alias("n")).agg(F.count_if(F.col("n") == 2), F.count("n")).first()
    assert [row.in_both, row.in_either] == pytest.approx(list(exact), abs=0.04 * exact[1])


def test_rule_change(spark):
    files = [edition(1, "l", "l_202006.csv", HEADER), edition(2, "l", "l_202011.csv", HEADER), edition(3, "l", "l_202106.csv", HEADER[:2])]
    rows = [record(1, 1, system_id="1", processor_generation="AMD Zen", processor_technology="AMD x86_64"),
            record(1, 2, system_id="2", processor_generation="AMD Zen", processor_technology="Intel"),
            record(1, 3, system_id="2", processor_generation="", processor_technology="Intel"),
            record(2, 1, system_id="1", processor_generation="Zen", processor_technology="AMD x86_64"),
            record(2, 2, system_id="1", processor_generation="AMD", processor_technology=""),
            record(2, 3, system_id="3", processor_generation="Zen", processor_technology="AMD x86_64"),
            record(3, 1, system_id="3", processor_generation="Zen")]
    data = list_data(spark, files, rows)
    systems = impact.ruled_systems(data)
    columns = ("file_id", "old_count", "new_count", "gained", "lost", "old_growth_pct", "new_growth_pct")
    assert rows_of(impact.rule_change_impact(data, systems), *columns) == [
        (1, 2, 1, 0, 1, None, None), (2, 1, 2, 1, 0, -50.0, 100.0), (3, 0, 0, 0, 0, -100.0, -100.0)]
    assert rows_of(impact.changed_systems(data, systems), "file_id", "server_key", "change", "processor_technology") == [
        (1, "2", "lost", "Intel"), (2, "3", "gained", "AMD x86_64")]


def test_rule_change_agrees_with_cohort_growth(spark, small_dir):
    data = load_list_data(spark, small_dir)
    rows = impact.rule_change_impact(data, impact.ruled_systems(data)).collect()
    assert all(r.new_count - r.old_count == r.gained - r.lost for r in rows) and any(r.gained for r in rows)
    assert {r.file_id: (r.old_count, r.old_growth_pct) for r in rows} == {
        r.file_id: (r.amd_server_count, r.growth_pct) for r in trends.cohort_growth(data).collect()}
    same = F.col("processor_generation").contains("AMD")
    unchanged = impact.rule_change_impact(data, impact.ruled_systems(data, same, same))
    assert unchanged.where("gained > 0 or lost > 0").isEmpty()
