"""Record-level rules on small inline files: keys, dedupe, role fallbacks, top-k ties."""

from __future__ import annotations

from helpers import edition, list_data, record, rows_of
from rankline.operators import breakdown, counts, identity, labels, topk
from rankline.operators.base import keyed


def test_server_key_recipes(spark):
    files = [edition(1, "l", "a_202006.csv", ["System ID", "Name"]),
             edition(2, "l", "a_202011.csv", ["Name", "Site ID"]),
             edition(3, "l", "a_202106.csv", ["Name"]),
             edition(4, "l", "a_202111.csv", ["Rank"])]
    rows = [record(1, 1, system_id="123.0", name="x"), record(1, 2, system_id=" ", name="y"),
            record(1, 3, system_id="124", name="z"),
            record(2, 1, name="A", site_id="7"), record(2, 2, name="N/A", site_id="7"),
            record(3, 1, name="B"), record(4, 1, rank="1")]
    data = list_data(spark, files, rows)
    assert rows_of(keyed(data), "file_id", "record_no", "server_key") == [
        (1, 1, "123"), (1, 2, "nan"), (1, 3, "124"), (2, 1, "A::7"), (2, 2, "nan::7"), (3, 1, "B"), (4, 1, "1")]


def test_dedupe_keeps_first_and_replays_once(spark):
    files = [edition(1, "l", "a_202006.csv", ["System ID", "Name", "Year"])]
    rows = [record(1, 2, system_id="1", name="second", year="2020"),
            record(1, 1, system_id="1", name="first", year="2021"),
            record(1, 1, system_id="1", name="first", year="2021"),
            record(1, 3, system_id="2", name="other", year="2022")]
    data = list_data(spark, files, rows)
    assert rows_of(counts.dedupe_servers(data), "server_key", "record_no") == [("1", 1), ("2", 3)]
    conflicts = identity.duplicate_conflicts(data).collect()
    assert [(r.server_key, r.n_records, r.first_record_no, r.differing) for r in conflicts] == \
        [("1", 2, 1, ["name", "year"])]
    assert rows_of(labels.build_year(data), "record_no", "build_year") == [(1, 2021), (2, 2020), (3, 2022)]


def test_technology_fallback_is_per_file(spark):
    files = [edition(1, "l", "a_202006.csv", ["Processor Technology", "Processor Generation"]),
             edition(2, "l", "a_202011.csv", ["Processor Generation"])]
    rows = [record(1, 1, processor_technology="AMD Zen-3", processor_generation="x"),
            record(1, 2, processor_technology="", processor_generation="AMD Zen-3"),
            record(2, 1, processor_generation="AMD Zen-2"),
            record(2, 2, processor_generation="EPYC 7763")]
    data = list_data(spark, files, rows)
    assert rows_of(labels.filter_cpu_technology(data), "file_id", "record_no") == [(1, 1), (2, 1)]
    assert rows_of(labels.cpu_vendor(data), "file_id", "record_no", "cpu_vendor") == \
        [(1, 1, "AMD"), (1, 2, "Other"), (2, 1, "AMD"), (2, 2, "AMD")]


def test_top_by_rank_order_and_ties(spark):
    files = [edition(1, "l", "a_202006.csv", ["Rank"])]
    rows = [record(1, 1, rank="58"), record(1, 2, rank="7"), record(1, 3, rank="19"), record(1, 4, rank="2"),
            record(1, 5, rank="x"), record(1, 6, rank="7"), record(1, 6, rank="7")]
    data = list_data(spark, files, rows)
    got = rows_of(topk.top_by_rank(data, 3), "position", "record_no", "rank_value")
    assert got == [(1, 4, 2.0), (2, 2, 7.0), (3, 6, 7.0)]
    assert len(rows_of(topk.top_by_rank(data, 10))) == 6


def test_model_breakdown(spark):
    files = [edition(1, "l", "a_202006.csv", ["System ID", "Accelerator/Co-Processor"])]
    accs = ["NVIDIA H100", "NVIDIA B200", "NVIDIA A100", "AMD Instinct MI300A", "", "8,138,240",
            "PEZY-SC3", "PEZY-SC3 ", "Intel Max 1550"]
    rows = [record(1, i + 1, system_id=str(i), accelerator=a) for i, a in enumerate(accs)]
    data = list_data(spark, files, rows)
    got = [(r.ord, r.level, r.vendor, r.family, r.detail, r.server_count)
           for r in breakdown.model_breakdown(data).orderBy("ord").collect()]
    assert got == [
        (1, 0, None, None, None, 9),
        (2, 1, "NVIDIA", None, None, 3),
        (3, 2, "NVIDIA", "B200", None, 1),
        (4, 2, "NVIDIA", "H100", None, 1),
        (5, 2, "NVIDIA", "Ampere and older", None, 1),
        (6, 3, "NVIDIA", "Ampere and older", "A100 variants", 1),
        (7, 1, "AMD", None, None, 1),
        (8, 2, "AMD", "MI300A", None, 1),
        (9, 1, "other", None, None, 3),
        (10, 2, "other", "PEZY-SC3", None, 2),
        (11, 2, "other", "Intel Max 1550", None, 1),
        (12, 1, "none", None, None, 2),
    ]


def test_empty_middle_cohort_keeps_zero(spark):
    header = ["System ID", "Processor Generation", "Year"]
    files = [edition(i, "l", f"a_20{20 + i}06.csv", header) for i in (1, 2, 3)]
    rows = [record(1, 1, system_id="1", processor_generation="AMD Zen-3", year="2022"),
            record(2, 1, system_id="1", processor_generation="Intel", year="2022"),
            record(3, 1, system_id="1", processor_generation="AMD Zen-3", year="2022")]
    data = list_data(spark, files, rows)
    assert rows_of(counts.cohort_manifest(data), "file_id", "amd_server_count") == [(1, 1), (2, 0), (3, 1)]
    from rankline.operators import transitions
    got = rows_of(transitions.edition_transitions(data), "current_file_id", "added", "dropped")
    assert got == [(2, 0, 1), (3, 1, 0)]


def test_other_accelerators_are_listed_by_their_text(spark):
    files = [edition(1, "l", "a_202006.csv", ["System ID", "Accelerator/Co-Processor"])]
    rows = [record(1, 1, system_id="1", accelerator="Other AMD"), record(1, 2, system_id="2", accelerator="AMD Instinct MI100")]
    got = rows_of(breakdown.model_breakdown(list_data(spark, files, rows)).where("level = 2"), "vendor", "family")
    assert got == [("other", "Other AMD")]
