"""Counts, trends, transitions and identity over four small editions, against results worked out by hand.

Systems of the list ``perf`` by edition (id: build year, processor, accelerator):

* June 2022: 10: 2021 AMD AMD; 11: 2022 AMD NVIDIA; 12: 2022 Intel none
* November 2022: 10: 2021 AMD AMD; 13: 2022 AMD none, listed twice; 14: 2022 Intel AMD
* June 2023: 13: 2022 AMD NVIDIA; 15: 2023 AMD AMD; 14: 2022 Intel AMD; 16: 2019 AMD none

The list ``green`` has one edition, June 2023, with systems 15 and 17.  Everything is made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import edition, list_data, record, rows_of
from rankline.operators import catalog, counts, identity, labels, topk, transitions, trends

HEADER = ["System ID", "Manufacturer", "Country", "Year", "Segment", "Processor Generation",
          "Accelerator/Co-Processor", "Interconnect Family"]
AMD, INTEL = "AMD Zen-3 (Milan)", "Intel Ice Lake"


@pytest.fixture(scope="module")
def data(spark):
    files = [edition(1, "perf", "perf_202206.csv", HEADER), edition(2, "perf", "perf_202211.csv", HEADER),
             edition(3, "perf", "perf_202306.csv", HEADER), edition(4, "green", "green_202306.csv", HEADER)]
    cells = [
        (1, 1, "10", "HPE", "Norway", "2021", "Research", AMD, "AMD Instinct MI250X", "Infiniband"),
        (1, 2, "11", "Dell", "Italy", "2022", " Industry ", AMD, "NVIDIA A100", "Ethernet"),
        (1, 3, "12", "HPE", "Italy", "2022", "Elsewhere", INTEL, "", "Gigabit Ethernet"),
        (2, 1, "10.0", "HPE", "Norway", "2021", "Research", AMD, "AMD Instinct MI250X", "Infiniband"),
        (2, 2, "13", "Dell", "", "2022", "", AMD, "", "Gigabit Ethernet"),
        (2, 3, "13", "Dell", "Chile", "2023", "Vendor", AMD, "NVIDIA A100", "Infiniband"),
        (2, 4, "14", "Lenovo", "Chile", "2022", "", INTEL, "AMD Instinct MI100", "Omnipath"),
        (3, 1, "13", "Dell", "Italy", "2022", "", AMD, "NVIDIA H100", "ethernet"),
        (3, 2, "15", "Dell", "Italy", "2023", "", AMD, "AMD Instinct MI300A", "Infiniband"),
        (3, 3, "14", "Lenovo", "Chile", "2022", "", INTEL, "AMD Instinct MI100", "Omnipath"),
        (3, 4, "16", "HPE", "Norway", "2019", "", AMD, "", "Infiniband"),
        (4, 1, "15", "Dell", "Kenya", "2023", "", AMD, "AMD Instinct MI300A", "Infiniband"),
        (4, 2, "17", "IBM", "Kenya", "2023", "", INTEL, "", "Infiniband"),
    ]
    names = ("system_id", "manufacturer", "country", "year", "segment", "processor_generation", "accelerator",
             "interconnect_family")
    rows = [record(f, n, **dict(zip(names, values))) for f, n, *values in cells]
    return list_data(spark, files, rows + rows[:2])  # two rows are delivered twice


def test_missing_editions(data):
    assert rows_of(catalog.missing_editions(data, 1, dt.date(2023, 12, 31))) == \
        [("green", 202311, "2023-11"), ("perf", 202311, "2023-11")]
    assert rows_of(catalog.missing_editions(data, 2, dt.date(2023, 10, 1))) == \
        [("green", 202206, "2022-06"), ("green", 202211, "2022-11")]
    with pytest.raises(ValueError):
        catalog.missing_editions(data, 0)


def test_filter_accelerator(data):
    assert rows_of(labels.filter_accelerator(data), "file_id", "record_no") == \
        [(1, 1), (2, 1), (2, 4), (3, 2), (3, 3), (4, 1)]


def test_build_years(data):
    cols = ("file_id", "build_year", "server_count")
    assert rows_of(counts.gpu_build_year_counts(data), *cols) == \
        [(1, 2021, 1), (2, 2021, 1), (2, 2022, 1), (3, 2022, 1), (3, 2023, 1), (4, 2023, 1)]
    assert rows_of(counts.latest_build_year_counts(data), *cols) == [(3, 2022, 1), (3, 2023, 1), (4, 2023, 1)]
    assert rows_of(trends.dense_build_year_trend(data), *cols) == [
        (1, 2021, 1), (1, 2022, 1), (1, 2023, 0), (2, 2021, 1), (2, 2022, 1), (2, 2023, 0),
        (3, 2021, 0), (3, 2022, 1), (3, 2023, 1), (4, 2023, 1)]


def test_countries(data):
    assert rows_of(counts.top_countries(data)) == [("green", 1, "Kenya", 1), ("perf", 1, "Italy", 2)]
    assert rows_of(counts.country_counts(data), "file_id", "country", "server_count") == \
        [(1, "Italy", 1), (3, "Italy", 2), (4, "Kenya", 1)]
    assert rows_of(trends.country_trend(data), "file_id", "country", "server_count") == \
        [(1, "Italy", 1), (3, "Italy", 2), (4, "Kenya", 1)]


def test_interconnects(data):
    assert rows_of(counts.interconnect_counts(data), "file_id", "interconnect_family", "server_count") == [
        (1, "Ethernet", 1), (1, "Infiniband", 1), (2, "Ethernet", 1), (2, "Infiniband", 1),
        (3, "Ethernet", 1), (3, "Infiniband", 2), (4, "Infiniband", 1)]
    assert rows_of(topk.ranked_interconnects(data)) == \
        [("green", 1, "Infiniband", 1), ("perf", 1, "Infiniband", 2), ("perf", 2, "Ethernet", 1)]
    assert rows_of(counts.year_interconnect_counts(data), "file_id", "combo_label", "server_count") == [
        (1, "2021 | Infiniband", 1), (1, "2022 | Ethernet", 1), (2, "2021 | Infiniband", 1), (2, "2022 | Ethernet", 1),
        (3, "2022 | Ethernet", 1), (3, "2023 | Infiniband", 1), (4, "2023 | Infiniband", 1)]
    assert rows_of(topk.top_year_interconnects(data), "list_name", "position", "combo_label", "server_count") == \
        [("green", 1, "2023 | Infiniband", 1), ("perf", 1, "2022 | Ethernet", 1), ("perf", 2, "2023 | Infiniband", 1)]


def _dense(df, category, categories):
    """{file: counts in the order of ``categories``}; every file must list every category once."""
    rows = rows_of(df, "file_id", category, "server_count")
    assert len(rows) == 4 * len(categories)
    held = {(f, c): n for f, c, n in rows}
    return {f: [held[f, c] for c in categories] for f in (1, 2, 3, 4)}


def test_vendors(data):
    assert _dense(counts.accelerator_vendor_counts(data), "accelerator_vendor", ["NVIDIA", "AMD", "Intel", "none", "other"]) \
        == {1: [1, 1, 0, 0, 0], 2: [0, 1, 0, 1, 0], 3: [1, 1, 0, 1, 0], 4: [0, 1, 0, 0, 0]}
    assert _dense(counts.gpu_vendor_counts(data), "gpu_vendor", ["AMD", "Intel", "NVIDIA", "Other"]) \
        == {1: [1, 0, 1, 0], 2: [2, 0, 0, 0], 3: [2, 0, 1, 0], 4: [1, 0, 0, 0]}
    shares = trends.accelerator_share_all(data).where("file_id = 3")
    assert rows_of(shares, "vendor", "server_count", "total", "offset") == \
        [("AMD", 2, 3, 1), ("Intel", 0, 3, 3), ("NVIDIA", 1, 3, 0), ("other", 0, 3, 3)]


def test_manufacturers_and_segments(data):
    assert rows_of(counts.manufacturer_counts(data), "file_id", "manufacturer_group", "server_count") == [
        (1, "Dell", 1), (1, "HPE", 2), (1, "Lenovo", 0), (2, "Dell", 1), (2, "HPE", 1), (2, "Lenovo", 1),
        (3, "Dell", 2), (3, "HPE", 1), (3, "Lenovo", 1), (4, "Dell", 1), (4, "IBM", 1)]
    assert _dense(counts.category_counts(data, ["Research", "Industry", "Vendor"]), "category",
                  ["Research", "Industry", "Vendor"]) == {1: [1, 1, 0], 2: [1, 0, 0], 3: [0, 0, 0], 4: [0, 0, 0]}


def test_transitions(data):
    cols = ("current_file_id", "build_year", "previous_count", "current_count", "added", "dropped", "net_change")
    assert rows_of(transitions.edition_transitions(data), *cols) == [
        (2, 2021, 1, 1, 0, 0, 0), (2, 2022, 1, 1, 1, 1, 0),
        (3, 2021, 1, 0, 0, 1, -1), (3, 2022, 1, 1, 0, 0, 0), (3, 2023, 0, 1, 1, 0, 1)]
    assert rows_of(transitions.gpu_transitions(data), *cols) == [
        (2, 2021, 1, 1, 0, 0, 0), (2, 2022, 0, 1, 1, 0, 1),
        (3, 2021, 1, 0, 0, 1, -1), (3, 2022, 1, 1, 0, 0, 0), (3, 2023, 0, 1, 1, 0, 1)]
    assert rows_of(transitions.transition_totals(data), "current_file_id", *cols[2:]) == \
        [(2, 2, 2, 1, 1, 0), (3, 2, 2, 1, 1, 0)]


def test_identity(data):
    assert rows_of(identity.key_format_drift(data)) == [("perf", "10", ["10", "10.0"], 2)]
    assert rows_of(identity.cross_list_overlap(data)) == [(202306, "green", "perf", 4, 3, 1, 1, 3)]
    assert rows_of(identity.system_tenure(data), "list_name", "server_key", "first_edition", "last_edition", "files") == [
        ("green", "15", 202306, 202306, 1), ("green", "17", 202306, 202306, 1),
        ("perf", "10", 202206, 202211, 2), ("perf", "11", 202206, 202206, 1), ("perf", "12", 202206, 202206, 1),
        ("perf", "13", 202211, 202306, 2), ("perf", "14", 202211, 202306, 2), ("perf", "15", 202306, 202306, 1),
        ("perf", "16", 202306, 202306, 1)]
