"""A two-edition scenario: a June file with an accelerator column and a November file without.

Neither file has system or site ids, so the key is the name; neither has an
interconnect family or processor technology.  Reference year 2026.
"""

from __future__ import annotations

import pytest

from helpers import edition, list_data, record, rows_of
from rankline.operators import counts, labels, topk, transitions, trends
from rankline.operators.base import recent_build_years
from rankline.plans.jobs import latest_window_cohort

H24 = ["Rank", "Name", "Site", "Country", "Manufacturer", "Year", "Processor", "Processor Generation",
       "Accelerator/Co-Processor", "Rmax [TFlop/s]"]
H26 = [h for h in H24 if h != "Accelerator/Co-Processor"]


@pytest.fixture(scope="module")
def data(spark):
    files = [edition(1, "green", "green_202206.csv", H24), edition(2, "green", "green_202211.csv", H26)]
    r24 = [("1", "Alder", "Norway", "HPE", "2021", "AMD Zen-3 (Milan)", "AMD Instinct MI250X"),
           ("2", "Birch", "Italy", "Lenovo", "2022", "AMD Zen-3 (Milan)", "NVIDIA A100"),
           ("3", "Cedar", "Chile", "Lenovo", "2022", "Intel Ice Lake", "NVIDIA A100")]
    r26 = [("1", "Birch", "Italy", "Lenovo", "2022", "AMD Zen-3 (Milan)"),
           ("2", "Dogwood", "Kenya", "Lenovo", "2022", "AMD Zen-4 (Genoa)"),
           ("3", "Elm", "Chile", "HPE", "2021", "Intel Ice Lake")]
    rows = [record(1, i + 1, rank=r, name=n, site="S", country=c, manufacturer=m, year=y, processor=g,
                   processor_generation=g, accelerator=a if a is not None else "", rmax="1")
            for i, (r, n, c, m, y, g, a) in enumerate(r24)]
    rows += [record(2, i + 1, rank=r, name=n, site="S", country=c, manufacturer=m, year=y, processor=g,
                    processor_generation=g, rmax="1")
             for i, (r, n, c, m, y, g) in enumerate(r26)]
    return list_data(spark, files, rows)


def test_editions_and_cohort(data):
    assert rows_of(data.files, "file_id", "edition", "edition_seq", "is_latest") == \
        [(1, 202206, 1, False), (2, 202211, 2, True)]
    assert rows_of(counts.cohort_manifest(data), "file_id", "amd_server_count") == [(1, 2), (2, 2)]
    assert rows_of(counts.gpu_manifest(data), "file_id", "amd_gpu_count") == [(1, 1), (2, 0)]


def test_filters(data):
    assert len(rows_of(labels.filter_any_mention(data).where("file_id = 1"))) == 2
    assert len(rows_of(labels.filter_gpu_mention(data).where("file_id = 1"))) == 1
    assert len(rows_of(latest_window_cohort(data))) == 2


def test_window_and_build_years(data):
    assert rows_of(recent_build_years(data), "build_year", "seq") == [(2021, 2), (2022, 1)]
    assert rows_of(counts.build_year_counts(data), "edition", "build_year", "server_count") == \
        [(202206, 2021, 1), (202206, 2022, 1), (202211, 2022, 2)]


def test_transitions(data):
    got = rows_of(transitions.edition_transitions(data), "build_year", "previous_count", "current_count",
                  "added", "dropped", "net_change")
    assert got == [(2021, 1, 0, 0, 1, -1), (2022, 1, 2, 1, 0, 1)]


def test_vendor_counts(data):
    acc = {(r.file_id, r.accelerator_vendor): r.server_count
           for r in counts.accelerator_vendor_counts_all(data).collect()}
    assert acc[(1, "AMD")] == 1 and acc[(1, "none")] == 0 and acc[(1, "NVIDIA")] == 2
    assert all(acc[(2, v)] == 0 for v in ("NVIDIA", "AMD", "Intel", "none", "other"))
    cpu = {(r.file_id, r.cpu_vendor): r.server_count for r in counts.cpu_vendor_counts(data).collect()}
    assert (cpu[(1, "AMD")], cpu[(1, "Intel")], cpu[(2, "AMD")], cpu[(2, "Intel")]) == (2, 1, 2, 1)


def test_growth_and_top(data):
    assert rows_of(trends.cohort_growth(data), "file_id", "growth") == [(1, None), (2, "0%")]
    assert rows_of(trends.gpu_growth(data), "file_id", "growth") == [(1, None), (2, "-100%")]
    assert rows_of(counts.top_manufacturers(data), "position", "manufacturer_group") == [(1, "Lenovo"), (2, "HPE")]
    assert rows_of(counts.interconnect_counts(data)) == []
    assert rows_of(topk.top_by_rank(data, 2).where("file_id = 1"), "record_no") == [(1,), (2,)]


def test_country_share(data):
    got = rows_of(trends.cohort_country_share(data), "file_id", "country", "server_count", "total", "share_pct",
                  "change_points")
    assert got == [(1, "Italy", 1, 2, 50.0, None), (1, "Kenya", 0, 2, 0.0, None),
                   (2, "Italy", 1, 2, 50.0, 0.0), (2, "Kenya", 1, 2, 50.0, 50.0)]


def test_latest_tables_read_only_the_latest_files(data):
    """The latest file is chosen before rows are grouped, that is, below the first aggregate of the plan."""
    for df in (counts.top_countries(data), counts.top_manufacturers(data), topk.ranked_interconnects(data)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.rindex("Aggregate"):]
        assert any("Filter" in line and "edition_seq" in line for line in below.split("\n"))
