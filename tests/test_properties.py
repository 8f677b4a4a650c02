"""Laws that hold for every input: set arithmetic, idempotence, sums and partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankline.operators import counts, transitions
from rankline.operators.base import keyed
from rankline.sources.tables import ListData, load_list_data


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return load_list_data(spark, odd_dir)


def test_added_minus_dropped_is_net_change(data):
    t = transitions.edition_transitions(data)
    assert t.where(F.col("added") - F.col("dropped") != F.col("net_change")).count() == 0
    members = transitions.transition_members(data)
    per = members.groupBy("current_file_id", "build_year").agg(
        F.sum((F.col("status") == "added").cast("int")).alias("a"),
        F.sum((F.col("status") == "dropped").cast("int")).alias("d"))
    joined = t.join(per, ["current_file_id", "build_year"])
    assert joined.where((F.col("a") != F.col("added")) | (F.col("d") != F.col("dropped"))).count() == 0
    assert joined.count() == t.count()


def test_dedupe_is_idempotent(spark, data):
    kept = counts.dedupe_servers(data)
    again_rows = data.rows.join(kept.select("file_id", "record_no"), ["file_id", "record_no"], "left_semi")
    again = counts.dedupe_servers(ListData(files=data.files, rows=again_rows))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, kept.collect()))


def test_vendor_counts_sum_to_distinct_keys(data):
    distinct = keyed(data).groupBy("file_id").agg(F.countDistinct("server_key").alias("n"))
    sums = counts.cpu_vendor_counts(data).groupBy("file_id").agg(F.sum("server_count").alias("s"))
    assert sums.join(distinct, "file_id").where(F.col("s") != F.col("n")).count() == 0


def test_counts_do_not_depend_on_partitioning(spark, data):
    shuffled = ListData(files=data.files, rows=data.rows.repartition(7, F.rand(1)))
    a = sorted(map(tuple, transitions.edition_transitions(data).collect()))
    b = sorted(map(tuple, transitions.edition_transitions(shuffled).collect()))
    assert a == b


def test_build_year_counts_never_exceed_cohort(data):
    sizes = counts.cohort_manifest(data)
    per = counts.build_year_counts(data).groupBy("file_id").agg(F.sum("server_count").alias("s"))
    assert per.join(sizes, "file_id").where(F.col("s") > F.col("amd_server_count")).count() == 0
