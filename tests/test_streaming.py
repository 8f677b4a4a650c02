"""Streams over shuffled, replayed inputs end where the batch plans are, also across restarts."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import edition, record, tables
from rankline.operators import counts, trends, transitions
from rankline.sources.tables import load_list_data, read_table
from rankline.streaming import incremental as inc


@pytest.fixture(scope="module")
def stream_input(spark, small_dir):
    """list_rows split into shuffled files, with a slice of rows delivered twice."""
    folder = tempfile.mkdtemp(prefix="rankline-stream-")
    rows = read_table(spark, small_dir, "list_rows")
    doubled = rows.unionByName(rows.sample(0.1, seed=5)).withColumn("_part", (F.rand(11) * 6).cast("int"))
    parts = list(range(6))
    random.Random(3).shuffle(parts)
    for i, p in enumerate(parts):
        doubled.where(F.col("_part") == p).drop("_part").write.parquet(f"{folder}/in/{i:02d}")
    return folder


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cohort_manifest_stream_matches_batch(spark, small_dir, stream_input):
    ef = read_table(spark, small_dir, "edition_files")
    got = inc.stream_cohort_manifest(spark, ef, f"{stream_input}/in/*", max_files_per_trigger=1)
    want = trends.cohort_growth(load_list_data(spark, small_dir)).select(*got.columns)
    assert _sorted(got) == _sorted(want)


def test_transitions_stream_matches_batch(spark, small_dir, stream_input):
    ef = read_table(spark, small_dir, "edition_files")
    got = inc.stream_edition_transitions(spark, ef, f"{stream_input}/in/*", max_files_per_trigger=2)
    want = transitions.edition_transitions(load_list_data(spark, small_dir)).select(*got.columns)
    assert _sorted(got) == _sorted(want)


def test_first_appearances_stream_matches_batch(spark, small_dir, stream_input):
    ef = read_table(spark, small_dir, "edition_files")
    got = inc.stream_first_appearances(spark, ef, f"{stream_input}/in/*", max_files_per_trigger=1)
    data = load_list_data(spark, small_dir)
    kept = counts.dedupe_servers(data).join(data.files.select("file_id", "edition_seq"), "file_id")
    want = (kept.groupBy("list_name", "server_key")
            .agg(F.min(F.struct("edition_seq", "file_id", "edition", "record_no")).alias("f"))
            .select("list_name", "server_key", "f.file_id", "f.edition", "f.record_no"))
    assert _sorted(got) == _sorted(want)


def test_restart_neither_loses_nor_doubles(spark, small_dir):
    """Feed half the files, stop, add the rest (with replays of the first half), run again."""
    folder = tempfile.mkdtemp(prefix="rankline-restart-")
    rows = read_table(spark, small_dir, "list_rows").withColumn("_half", (F.col("record_no") % 2))
    rows.where("_half = 0").drop("_half").write.parquet(f"{folder}/in/a")
    ef = read_table(spark, small_dir, "edition_files")
    inc.stream_cohort_manifest(spark, ef, f"{folder}/in/*").collect()
    rows.where("_half = 1").drop("_half").write.parquet(f"{folder}/in/b")
    rows.where("_half = 0").drop("_half").write.parquet(f"{folder}/in/c")
    got = inc.stream_cohort_manifest(spark, ef, f"{folder}/in/*")
    want = trends.cohort_growth(load_list_data(spark, small_dir)).select(*got.columns)
    assert _sorted(got) == _sorted(want)


@pytest.mark.parametrize("stream", [inc.stream_cohort_manifest, inc.stream_edition_transitions,
                                    inc.stream_first_appearances])
def test_rows_may_arrive_before_their_file_is_catalogued(spark, stream, tmp_path):
    header = ["System ID", "Processor Generation", "Year"]
    files = [edition(1, "l", "a_202006.csv", header), edition(2, "l", "a_202011.csv", header),
             edition(3, "l", "a_202106.csv", header)]
    rows = [record(f, n, system_id=key, processor_generation="AMD Zen-3", year="2022")
            for f, n, key in [(1, 1, "7"), (2, 1, "7.0"), (2, 2, "8"), (3, 1, "8"), (3, 2, "9"), (3, 3, "9.0")]]
    catalog, entries = tables(spark, files, rows)
    entries.write.parquet(f"{tmp_path}/in/a")
    stream(spark, catalog.where("file_id > 1"), f"{tmp_path}/in/*").collect()
    got = _sorted(stream(spark, catalog, f"{tmp_path}/in/*"))
    assert got == {
        "stream_cohort_manifest": [(1, "l", "a_202006.csv", 202006, 1), (2, "l", "a_202011.csv", 202011, 2),
                                   (3, "l", "a_202106.csv", 202106, 2)],
        "stream_edition_transitions": [("l", 1, 2, 2022, 1, 2, 1, 0, 1), ("l", 2, 3, 2022, 2, 2, 1, 1, 0)],
        "stream_first_appearances": [("l", "7", 1, 202006, 1), ("l", "8", 2, 202011, 2), ("l", "9", 3, 202106, 2)],
    }[stream.__name__]


def test_snapshots_replace_old_batches(spark, tmp_path):
    schema = "k string, v int"

    def write(batch_id, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/sink/batch_id={batch_id}")

    def current(snapshot_batches):
        return _sorted(inc.current_values(spark, str(tmp_path), ["k"], "v", schema, snapshot_batches))

    write(0, [("a", 1), ("b", 1)])
    write(1, [("a", 2)])
    assert current(3) == [("a", 2), ("b", 1)] and not (tmp_path / "snapshots").exists()
    write(2, [("c", 3)])
    assert current(3) == [("a", 2), ("b", 1), ("c", 3)] and (tmp_path / "snapshots/2").exists()
    write(3, [("b", 4)])
    assert current(3) == [("a", 2), ("b", 4), ("c", 3)]
