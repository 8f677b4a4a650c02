"""Value-to-label tables for the classifiers and cell functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankline.functions import classify, rules
from rankline.functions.text import (build_year, decimal_value, edition_key, growth_label, is_missing,
                                     is_numeric_text, matches, normalise_id, pattern, share_label, trim_u)


def labels(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_accelerator_vendor(spark):
    cases = {
        None: "none", "": "none", "   ": "none", "7250113.0": "none", "7250113": "none", "8,138,240": "none",
        "1_000": "none", "-1e5": "none", "inf": "none", "NaN": "none", "N/A": "none",
        "NVIDIA H200 NVL 141GB": "NVIDIA", "nvidia B200": "NVIDIA",
        "AMD Instinct MI355X": "AMD", "AMD Instinct MI210": "AMD",
        "Intel Data Center GPU Max": "Intel", "Intel Xeon Max 9470": "Intel",
        "Vector Engine 20B": "other", "Intel Omni-Path 100G": "other", "Intel Max 1550": "other",
        "AMD Radeon VII": "other", "Tesla V100": "other",
    }
    assert labels(spark, classify.accelerator_vendor, list(cases)) == list(cases.values())


def test_gpu_vendor(spark):
    values = ["", "Vector Engine 20B", "NVIDIA A100", "AMD Instinct MI250X", "Intel Data Center GPU Max"]
    got = labels(spark, lambda c: classify.gpu_vendor(classify.accelerator_vendor(c)), values)
    assert got == [None, "Other", "NVIDIA", "AMD", "Intel"]


def test_cpu_vendor(spark):
    cases = {"AMD Zen-5 (Turin)": "AMD", "EPYC 7763": "AMD", "Intel Emerald Rapids": "Intel",
             "ARMv8.2-A SVE": "ARM", "Fujitsu A64FX": "ARM", "NVIDIA Grace Hopper": "NVIDIA", "": "Other",
             None: "Other", "ThunderX2": "Other", "Graviton3": "Other"}
    assert labels(spark, classify.cpu_vendor, list(cases)) == list(cases.values())


def test_manufacturer_group(spark):
    cases = {"ASUSTeK Computer Inc.": "ASUSTeK", "Asus": "ASUSTeK", "NVIDIA Corporation": "NVIDIA",
             "Hewlett Packard Enterprise": "HPE", "IBM / NVIDIA": "NVIDIA", "Hewlett-Packard": "Hewlett-Packard",
             " NEC ": "NEC", "lenovo ": "Lenovo", "Cray Inc.": "HPE", "Dawning": "Sugon", "Bull": "Atos",
             "": "Unknown", None: "Unknown", "\tDELL EMC ": "Dell"}
    assert labels(spark, classify.manufacturer_group, list(cases)) == list(cases.values())


def test_interconnect_group(spark):
    cases = {"Gigabit Ethernet": "Ethernet", "Ethernet": "Ethernet", "ethernet": "Ethernet",
             "Infiniband HDR": "Infiniband HDR", "10G Ethernet": "10G Ethernet",
             " Custom Interconnect ": "Custom Interconnect", None: "Unknown", "nan": "Unknown"}
    assert labels(spark, classify.interconnect_group, list(cases)) == list(cases.values())


def test_model_families(spark):
    nvidia = {"B200 SXM": "B200", "GH200 Superchip": "H200", "H100 SXM5": "H100", "A100": "Ampere and older",
              "NVIDIA H100/H200": "H200", "NVIDIA L40S": "Ampere and older"}
    got = labels(spark, lambda c: classify.model_family(F.lit("NVIDIA"), c), list(nvidia))
    assert got == list(nvidia.values())
    amd = {"MI355X": "MI355X", "MI300X": "MI300X", "MI300A": "MI300A", "MI250X": "MI200 series",
           "MI100": "Other AMD"}
    assert labels(spark, lambda c: classify.model_family(F.lit("AMD"), c), list(amd)) == list(amd.values())
    intel = {"Data Center GPU Max 1550": "Data Center GPU Max 1550", "Xeon Max 9470": "Data Center GPU Max",
             "Ponte Vecchio": "Other Intel"}
    assert labels(spark, lambda c: classify.model_family(F.lit("Intel"), c), list(intel)) == list(intel.values())
    detail = {"NVIDIA A100": "A100 variants", "NVIDIA Volta GV100": "Volta GV100", "Tesla V100": "Tesla V100",
              "Tesla GP100": "Tesla GP100", "Tesla P100": "Tesla P100", "NVIDIA A40": "A40",
              "NVIDIA L40S": "Other Ampere and older"}
    got = labels(spark, lambda c: classify.model_detail(F.lit("Ampere and older"), c), list(detail))
    assert got == list(detail.values())


def test_build_year_and_numbers(spark):
    years = {"2023": 2023, "2023.0": 2023, " 2023 ": 2023, "2024.5": None, "n/a": None, "20 23": None,
             "TBD": None, None: None, " 2022\t": 2022}
    assert labels(spark, build_year, list(years)) == list(years.values())
    assert labels(spark, decimal_value, ["12.5", " 3 ", "x", "1e3"]) == [12.5, 3.0, None, 1000.0]
    assert labels(spark, is_numeric_text, ["8,138,240", "1_000", "1__0", "abc", "+.5e-3", "Infinity"]) == \
        [True, True, False, False, True, True]


def test_missing_and_trim(spark):
    tokens = ["", "  ", "None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A",
              "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "#N/A N/A", " nan ", None]
    assert all(labels(spark, is_missing, tokens))
    assert not any(labels(spark, is_missing, ["0", "none", "NAN", "x"]))
    assert labels(spark, trim_u, ["\t a  ", " b　"]) == ["a", "b"]


def test_edition_key_and_ids(spark):
    names = {"perf_xyz_a_202406.csv": 202406, "GREEN_2025.tsv": 202500, "notes.tsv": 0,
             "x_2019_202311.csv": 202311}
    assert labels(spark, edition_key, list(names)) == list(names.values())
    assert labels(spark, normalise_id, ["123.0", " 123 ", "123.00", "1.0.0"]) == ["123", "123", "123.00", "1.0"]


@pytest.mark.parametrize("cur,prev,label", [(132, 120, "+10%"), (45, 50, "-10%"), (7, 7, "0%"),
                                            (5, 0, "new"), (0, 0, None), (999, 1000, "-0%"),
                                            (1001, 1000, "+0%"), (5, None, None)])
def test_growth_labels(spark, cur, prev, label):
    df = spark.createDataFrame([(cur, prev)], "c long, p long")
    lab, _ = growth_label(F.col("c"), F.col("p"))
    assert df.select(lab).first()[0] == label


def test_share_labels(spark):
    df = spark.createDataFrame([(3, 12), (0, 9), (1, 8), (23, 40), (3, 0)], "c long, t long")
    lab, pct = share_label(F.col("c"), F.col("t"))
    got = [tuple(r) for r in df.select(lab, pct).collect()]
    assert got == [("25%", 25.0), ("0%", 0.0), ("12%", 12.0), ("57%", 57.0), ("0%", 0.0)]


def test_a_rule_is_found_in_long_texts_whatever_the_case(spark):
    texts = ["AMD Instinct", "node, mi250X", "Gemini 300", "M\u0130300A", "m\u0131210", "In\u017ftinct", "MI3", "Fir", "", None, "nan"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    plain = F.coalesce(F.col("t").rlike(pattern(rules.AMD_GPU)), F.lit(False))
    got = df.select(matches("t", rules.AMD_GPU), plain).collect()
    assert [r[0] for r in got] == [r[1] for r in got] and [r[0] for r in got][:3] == [True, True, False]
