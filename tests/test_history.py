"""Histories of systems and sites, and performance reports, on small editions made up for the tests."""

from __future__ import annotations

import pytest

from helpers import edition, list_data, record, rows_of, shuffles_of
from rankline.operators import history, performance

FULL = ["System ID", "Site ID", "Manufacturer", "Country", "Processor", "Processor Technology", "Processor Generation",
        "Accelerator", "Rmax", "Power"]
SHORT = [h for h in FULL if h not in ("Processor Technology", "Accelerator")]


@pytest.fixture(scope="module")
def data(spark):
    """Three editions; the second has no columns for processor technology and accelerator."""
    files = [edition(1, "l", "l_202006.csv", FULL), edition(2, "l", "l_202011.csv", SHORT),
             edition(3, "l", "l_202106.csv", FULL)]
    rows = [
        record(1, 1, system_id="1", site_id="7", manufacturer=" Acme ", country="Chile", processor="EPYC",
               processor_technology="AMD Zen-2", processor_generation="AMD", accelerator="", rmax="10", power="2"),
        record(1, 2, system_id="2", site_id="8", manufacturer="Acme", country="Chile", processor="Xeon",
               processor_technology="Intel Xeon", processor_generation="Intel", accelerator="NVIDIA A100", rmax="30",
               power="3"),
        record(2, 1, system_id="1.0", site_id="7", manufacturer="Acme", country="Peru", processor="EPYC",
               processor_generation="AMD", rmax="1e999", power="2"),
        record(2, 2, system_id="3", site_id="8.0", manufacturer="N/A", processor="EPYC", processor_generation="AMD",
               rmax="20"),
        record(2, 2, system_id="3", site_id="8.0", manufacturer="N/A", processor="EPYC", processor_generation="AMD",
               rmax="20"),
        record(3, 1, system_id="1", site_id="7", manufacturer="Acme", country="Peru", processor="EPYC",
               processor_technology="AMD Zen-3", processor_generation="AMD", accelerator="NVIDIA H100", rmax="n/a",
               power="2"),
        record(3, 5, system_id="3", site_id="8", manufacturer="Acme", processor="EPYC", processor_technology="AMD Zen-4",
               processor_generation="AMD", accelerator="AMD Instinct MI300A", rmax="50", power="0"),
    ]
    return list_data(spark, files, rows)


def test_system_history(data):
    got = rows_of(history.system_history(data), "server_key", "version", "first_file_id", "valid_from", "valid_to",
                  "files", "changed", "manufacturer", "country", "accelerator")
    assert got == [
        ("1", 1, 1, 202006, 202011, 1, [], "Acme", "Chile", ""),
        ("1", 2, 2, 202011, 202106, 1, ["country"], "Acme", "Peru", ""),
        ("1", 3, 3, 202106, None, 1, ["accelerator"], "Acme", "Peru", "NVIDIA H100"),
        ("2", 1, 1, 202006, None, 1, [], "Acme", "Chile", "NVIDIA A100"),
        ("3", 1, 2, 202011, 202106, 1, [], "", "", "AMD Instinct MI300A"),
        ("3", 2, 3, 202106, None, 1, ["manufacturer"], "Acme", "", "AMD Instinct MI300A")]


def test_vendor_displacement(data):
    got = rows_of(history.vendor_displacement(data), "previous_file_id", "current_file_id", "lost_vendor", "won_vendor",
                  "sites")
    assert got == [(1, 2, "Intel", "AMD", 1)]


def test_retention(data):
    got = rows_of(history.retention_by_vendor(data), "entry_file_id", "cpu_vendor", "age", "entered", "listed",
                  "retention_pct")
    assert got == [(2, "AMD", 0, 1, 1, 100.0), (2, "AMD", 1, 1, 1, 100.0)]


def test_absent_columns_take_the_nearest_edition(data):
    got = rows_of(history.fill_absent_roles(data), "file_id", "record_no", "role", "value", "source_file_id",
                  "source_record_no")
    assert got == [(2, 1, "accelerator", "", 1, 1), (2, 1, "processor_technology", "AMD Zen-2", 1, 1),
                   (2, 2, "accelerator", "AMD Instinct MI300A", 3, 5),
                   (2, 2, "processor_technology", "AMD Zen-4", 3, 5)]


def test_absent_columns_leave_file_roles_out_of_shuffles(data):
    assert shuffles_of(history.fill_absent_roles(data), "roles") == 1  # where the files are put in order


def test_performance(data):
    got = rows_of(performance.performance_development(data), "file_id", "systems", "total_rmax", "top_rmax",
                  "entry_rmax", "growth_pct", "amd_rmax", "amd_share_pct")
    assert got == [(1, 2, 40.0, 30.0, 10.0, None, 10.0, 25.0), (2, 1, 20.0, 20.0, 20.0, -50.0, 20.0, 100.0),
                   (3, 1, 50.0, 50.0, 50.0, 150.0, 50.0, 100.0)]


def test_efficiency(data):
    got = rows_of(performance.vendor_efficiency(data), "file_id", "vendor", "systems", "gflops_per_watt",
                  "best_gflops_per_watt")
    assert got == [(1, "NVIDIA", 1, 10.0, 10.0), (1, "none", 1, 5.0, 5.0)]
