"""Workbook links on stored download pages, resolved against the page address.

Nothing is fetched: this reads a table of stored pages.  Resolution follows
RFC 3986 section 5.2 with column expressions: the base address is split by the
RFC's own regular expression, a relative path is merged with the base path and
dot segments are removed by folding over the path segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.sources.tables import read_table

# RFC 3986 appendix B: scheme, authority, path, query, fragment.
URI_PARTS = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?"


def _part(c: Column, group: int) -> Column:
    return F.regexp_extract(c, URI_PARTS, group)


def remove_dot_segments(path: Column) -> Column:
    """Remove ``.`` and ``..`` segments from a path, keeping its leading and trailing slashes."""
    segments = F.split(path, "/")
    folded = F.aggregate(
        segments, F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .otherwise(F.array_append(acc, s)))
    last = F.element_at(segments, -1)
    tail = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    joined = F.array_join(folded, "/")
    has_dots = path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(has_dots, F.concat(joined, tail)).otherwise(path)


def resolve(reference: Column, base: Column) -> Column:
    """Resolve ``reference`` against the absolute address ``base``."""
    scheme, authority = _part(base, 2), _part(base, 4)
    base_path, base_query = _part(base, 5), _part(base, 6)
    has_scheme = reference.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
    ref_path = _part(reference, 5)
    rest = F.concat(_part(reference, 6), _part(reference, 8))
    prefix = F.concat(scheme, F.lit("://"), authority)
    merged = F.when((authority != "") & (base_path == ""), F.concat(F.lit("/"), ref_path)).otherwise(
        F.concat(F.regexp_replace(base_path, "[^/]*$", ""), ref_path))
    return (F.when(has_scheme, reference)
            .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
            .when(reference.startswith("/"), F.concat(prefix, remove_dot_segments(ref_path), rest))
            .when(reference == "", F.concat(prefix, base_path, base_query))
            .when(reference.startswith("?"), F.concat(prefix, base_path, reference))
            .when(reference.startswith("#"), F.concat(prefix, base_path, base_query, reference))
            .otherwise(F.concat(prefix, remove_dot_segments(merged), rest)))


def page_links(pages: DataFrame, link_pattern: str = rules.DEFAULT_LINK_PATTERN,
               default_link: str | None = None) -> DataFrame:
    """Per page, the first link matching ``link_pattern`` (ignoring case), made absolute."""
    regex = "(?i)" + link_pattern
    raw = F.when(F.col("html").rlike(regex), F.regexp_extract("html", regex, 1))
    found = raw.isNotNull()
    link = F.when(found, resolve(raw, F.col("url"))).otherwise(F.lit(default_link).cast("string"))
    return pages.select("page_id", "url", raw.alias("raw_link"), link.alias("link"), found.alias("found"))


def page_links_at(spark, base_dir: str) -> DataFrame:
    return page_links(read_table(spark, base_dir, "link_pages"))
