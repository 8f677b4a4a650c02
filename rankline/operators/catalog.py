"""The editions dimension and the editions a list is still missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.sources.tables import ListData, load_list_data

EDITION_MONTHS = (6, 11)


def edition_catalog(data: ListData) -> DataFrame:
    """Each file with its edition, position in its list, previous file and latest flag."""
    return data.files.select("file_id", "list_name", "file_name", "edition", "edition_seq",
                             "prev_file_name", "is_latest")


def expected_editions(years: int, today: dt.date) -> list[int]:
    """June and November editions of the last ``years`` calendar years, up to today's month."""
    if years < 1:
        raise ValueError("years must be at least 1")
    out = []
    for year in range(today.year - years + 1, today.year + 1):
        for month in EDITION_MONTHS:
            if year == today.year and month > today.month:
                continue
            out.append(year * 100 + month)
    return out


def missing_editions(data: ListData, years: int = 4, today: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Per list, expected editions that no catalogued file covers, labelled YYYY-MM.

    The expected editions are a parameter-sized list (two per year), exploded
    per list; the anti-join is against the distinct (list, edition) pairs.
    """
    expected = expected_editions(years, today)
    lists = data.files.select("list_name").distinct()
    grid = lists.select("list_name", F.explode(F.array(*[F.lit(e) for e in expected])).alias("edition"))
    covered = data.files.select("list_name", "edition").distinct()
    label = F.format_string("%04d-%02d", (F.col("edition") / 100).cast("int"), F.col("edition") % 100)
    return (grid.join(covered, ["list_name", "edition"], "left_anti")
            .select("list_name", F.col("edition").cast("int"), label.alias("label")))


def edition_catalog_at(spark, base_dir: str) -> DataFrame:
    return edition_catalog(load_list_data(spark, base_dir))


def missing_editions_at(spark, base_dir: str) -> DataFrame:
    return missing_editions(load_list_data(spark, base_dir))
