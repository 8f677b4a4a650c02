"""Binding of drifting file headers to the fixed roles of an entry row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankline.functions.classify import normalise_header_text

# The roles of an entry row, in table column order.
ROLES = (
    "rank", "previous_rank", "name", "computer", "site", "site_id", "system_id", "manufacturer",
    "country", "year", "segment", "total_cores", "accelerator_cores", "rmax", "rpeak", "power",
    "processor", "processor_technology", "processor_generation", "accelerator",
    "interconnect_family", "interconnect",
)

# Normalised header spellings that bind a role under another name.
HEADER_VARIANTS = {
    "prev rank": "previous_rank",
    "system name": "name",
    "siteid": "site_id",
    "systemid": "system_id",
    "installation year": "year",
    "rmax tflop s": "rmax",
    "rpeak tflop s": "rpeak",
    "power kw": "power",
    "accelerator co processor": "accelerator",
    "accelerator co processor cores": "accelerator_cores",
}


def header_role(h: Column, overrides: dict[str, str] | None = None) -> Column:
    """The role a single header cell binds, or null.

    ``overrides`` maps a role to an exact header text: that header binds the
    role, and no other header does.
    """
    norm = normalise_header_text(h)
    direct = F.regexp_replace(norm, " ", "_")
    out = F.when(direct.isin(*ROLES), direct)
    for spelling, role in HEADER_VARIANTS.items():
        out = out.when(norm == spelling, F.lit(role))
    for role, text in (overrides or {}).items():
        out = F.when(h == F.lit(text), F.lit(role)).when(out == F.lit(role), F.lit(None)).otherwise(out)
    return out


def header_roles(header: Column | str, overrides: dict[str, str] | None = None) -> Column:
    """Per header position, the bound role (null when unbound)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(h, lambda x: header_role(x, overrides))


def bound_roles(header: Column | str, overrides: dict[str, str] | None = None) -> Column:
    """The distinct roles a header binds."""
    return F.array_distinct(F.array_compact(header_roles(header, overrides)))


def role_position(roles_by_position: Column, role: str) -> Column:
    """1-based position of the leftmost header bound to ``role``; 0 when absent."""
    return F.array_position(roles_by_position, F.lit(role))
