"""Physical plan shape: no Python in the core plans, no single-partition windows, pruned scans."""

from __future__ import annotations

import pytest

from rankline.operators import counts, labels, topk, transitions
from rankline.plans import jobs
from rankline.sources.tables import load_list_data


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [transitions.edition_transitions, counts.accelerator_vendor_counts_all,
                                counts.cpu_vendor_counts, labels.filter_gpu_mention, topk.top_by_rank,
                                counts.country_counts])
def test_core_plans_stay_in_the_jvm(spark, small_dir, fn):
    plan = plan_of(fn(load_list_data(spark, small_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = counts.cohort_manifest(load_list_data(spark, small_dir))
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "list_rows" in line][0]
    assert "accelerator" not in scan and "rmax" not in scan and "processor_generation" in scan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    df = topk.top_by_rank(load_list_data(spark, small_dir))
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def reads(df, name: str) -> bool:
    return any(name in file for file in df.inputFiles())


def test_report_tables_share_two_passes_over_the_rows(spark, small_dir, tmp_path):
    data = counts.tallied(load_list_data(spark, small_dir), str(tmp_path))
    datasets = jobs.report_datasets(data)
    assert {name for name, df in datasets.items() if reads(df, "list_rows")} == {"p6_top_systems", "p9_model_breakdown"}
    plain = jobs.report_datasets(load_list_data(spark, small_dir))
    for name in ("p1_cohort_growth", "p3_country_trend", "p4_year_interconnect_trend", "p7_gpu_vendor_share",
                 "p7_manufacturer_trend"):
        assert sorted(datasets[name].collect()) == sorted(plain[name].collect())


def test_build_year_tables_read_the_written_cohort(spark, small_dir, tmp_path):
    writer = jobs.TableWriter(spark, str(tmp_path))
    data = jobs.written_cohort(load_list_data(spark, small_dir), writer)
    assert jobs.written_cohort(data, writer) is data
    for df in (counts.cohort_manifest(data), counts.build_year_counts(data), jobs.latest_window_cohort(data),
               transitions.edition_transitions(data)):
        assert not reads(df, "list_rows") and reads(df, "/cohort/")
