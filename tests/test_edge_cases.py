"""Edge cases of the definitions: top-k ties, hidden remainder groups, display values."""

from __future__ import annotations

from helpers import edition, list_data, record
from rankline.operators import breakdown, counts, topk


def test_count_ties_break_by_label(spark):
    files = [edition(1, "l", "a_202606.csv", ["System ID", "Manufacturer"])]
    makers = ["Zeta", "Alpha", "Mid", "Mid", "Beta", "Zeta"]
    rows = [record(1, i + 1, system_id=str(i), manufacturer=m) for i, m in enumerate(makers)]
    data = list_data(spark, files, rows)
    got = [(r.position, r.manufacturer_group, r.server_count)
           for r in counts.top_manufacturers(data, 3).orderBy("position").collect()]
    assert got == [(1, "Mid", 2), (2, "Zeta", 2), (3, "Alpha", 1)]


def test_breakdown_can_show_remainder_groups(spark):
    files = [edition(1, "l", "a_202606.csv", ["System ID", "Accelerator/Co-Processor"])]
    accs = ["AMD Instinct MI100", "AMD Instinct MI250X", "NVIDIA L40S", "Intel Data Center GPU Ponte"]
    rows = [record(1, i + 1, system_id=str(i), accelerator=a) for i, a in enumerate(accs)]
    data = list_data(spark, files, rows)
    hidden = {(r.family, r.detail) for r in breakdown.model_breakdown(data).collect() if r.level >= 2}
    assert ("Other AMD", None) not in hidden and ("Ampere and older", "Other Ampere and older") not in hidden
    shown = {(r.family, r.detail) for r in breakdown.model_breakdown(data, include_other=True).collect()
             if r.level >= 2}
    assert {("Other AMD", None), ("Other Intel", None), ("Ampere and older", "Other Ampere and older")} <= shown


def test_top_systems_display_values(spark):
    header = ["Rank", "Name", "Manufacturer", "Country", "Year", "Processor", "Processor Generation",
              "Accelerator/Co-Processor"]
    files = [edition(1, "l", "a_202606.csv", header)]
    rows = [record(1, 1, rank="2.0", name="N/A", manufacturer="HPE", country=None, year="2024.0",
                   processor="EPYC", processor_generation="AMD Zen-4", accelerator="AMD Instinct MI300A"),
            record(1, 2, rank="x", name="B", manufacturer="HPE", country="France", year="2024.5",
                   processor="EPYC", processor_generation="AMD Zen-3", accelerator="")]
    data = list_data(spark, files, rows)
    got = [(r.table, r.position, r.rank, r.name, r.country, r.year, r.accelerator)
           for r in topk.top_systems(data).orderBy("table", "position").collect()]
    assert got == [("accelerator", 1, "2", "", "", "2024", "AMD Instinct MI300A"),
                   ("cpu", 1, "2", "", "", "2024", "AMD Instinct MI300A"),
                   ("cpu", 2, "", "B", "France", "", "")]
