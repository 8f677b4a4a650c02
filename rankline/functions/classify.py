"""Vendor, family and group classifiers, compiled from rule tables to ``CASE`` chains.

All functions take and return Columns, so they run inside whole-stage codegen;
no Python runs per row.  Rule tables default to ``rankline.functions.rules``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.functions.text import col, is_missing, is_numeric_text, matches, pattern, trim_u


def rule_chain(c: Column | str, table: Sequence[tuple[str, str]], default: Column | str | None) -> Column:
    """First matching ``(pattern, label)`` wins; ``default`` otherwise."""
    c = col(c)
    out = None
    for regex, label in table:
        cond = c.rlike(pattern(regex))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def accelerator_vendor(acc: Column | str,
                       table: Sequence[tuple[str, str]] = rules.ACCELERATOR_VENDOR_RULES) -> Column:
    """Accelerator vendor: ``none`` for missing or numeric cells, then the rules, else ``other``."""
    acc = col(acc)
    return (F.when(is_missing(acc) | is_numeric_text(acc), F.lit(rules.ACCELERATOR_VENDOR_NONE))
            .otherwise(rule_chain(acc, table, rules.ACCELERATOR_VENDOR_OTHER)))


def gpu_vendor(vendor: Column | str) -> Column:
    """GPU-market vendor from the accelerator vendor: null for none, ``Other`` for other."""
    vendor = col(vendor)
    return (F.when(vendor == rules.ACCELERATOR_VENDOR_NONE, F.lit(None).cast("string"))
            .when(vendor == rules.ACCELERATOR_VENDOR_OTHER, F.lit("Other"))
            .otherwise(vendor))


def cpu_vendor(text: Column | str, table: Sequence[tuple[str, str]] = rules.CPU_VENDOR_RULES) -> Column:
    """Processor vendor of a CPU text; missing text is ``Other``."""
    text = col(text)
    return F.when(is_missing(text), F.lit(rules.CPU_VENDOR_OTHER)).otherwise(
        rule_chain(text, table, rules.CPU_VENDOR_OTHER))


def manufacturer_group(m: Column | str, table: Sequence[tuple[str, str]] = rules.MANUFACTURER_RULES) -> Column:
    """Manufacturer group by alias rules; else the text trimmed of Unicode white space."""
    m = col(m)
    return F.when(is_missing(m), F.lit(rules.UNKNOWN)).otherwise(rule_chain(m, table, trim_u(m)))


def normalise_header_text(c: Column | str) -> Column:
    """Lower case, each run of characters other than a-z and 0-9 as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(col(c)), "[^a-z0-9]+", " "))


def interconnect_group(x: Column | str) -> Column:
    """Interconnect family with plain and gigabit Ethernet folded to ``Ethernet``."""
    x = col(x)
    norm = normalise_header_text(trim_u(x))
    return (F.when(is_missing(x), F.lit(rules.UNKNOWN))
            .when(norm.isin(*rules.ETHERNET_NAMES), F.lit(rules.ETHERNET))
            .otherwise(trim_u(x)))


def model_family(vendor: Column | str, acc: Column | str) -> Column:
    """Model family of an NVIDIA, AMD or Intel accelerator; null for other vendors."""
    vendor, acc = col(vendor), col(acc)
    return (F.when(vendor == "NVIDIA", rule_chain(acc, rules.NVIDIA_FAMILY_RULES, rules.NVIDIA_OLDER))
            .when(vendor == "AMD", rule_chain(acc, rules.AMD_FAMILY_RULES, rules.AMD_FAMILY_OTHER))
            .when(vendor == "Intel", rule_chain(acc, rules.INTEL_FAMILY_RULES, rules.INTEL_FAMILY_OTHER)))


def model_detail(family: Column | str, acc: Column | str) -> Column:
    """Detail of the older NVIDIA family; null for every other family."""
    return F.when(col(family) == rules.NVIDIA_OLDER,
                  rule_chain(acc, rules.NVIDIA_OLDER_DETAIL_RULES, rules.NVIDIA_OLDER_OTHER))


__all__ = ["rule_chain", "accelerator_vendor", "gpu_vendor", "cpu_vendor", "manufacturer_group",
           "interconnect_group", "normalise_header_text", "model_family", "model_detail", "matches"]
