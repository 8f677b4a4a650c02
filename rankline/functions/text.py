"""Cell-level text functions, all ``Column -> Column`` and JVM-side.

Cells arrive as exact text.  These helpers decide when a cell is missing, trim
Unicode white space, read numbers and years, and build the identifiers the
operators group on.  Spark's regular expressions are Java's; ``(?iU)`` gives the
case-insensitive, Unicode-aware word boundaries and white space the rules need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankline.functions import rules

# The Unicode White_Space characters (what Java's (?U)\s matches): tab to carriage
# return, space, next line, no-break space, ogham space mark, the en quad to hair
# space block, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                       0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def pattern(text: str) -> str:
    """A rule pattern as a Java regex: unanchored, ignoring case, Unicode classes."""
    return "(?iU)" + text


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_u(c: Column | str) -> Column:
    """Trim every kind of Unicode white space (Spark's plain ``trim`` keeps tabs)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def is_missing(c: Column | str) -> Column:
    """True for null, empty, white space only, or a null token once trimmed."""
    t = trim_u(c)
    return col(c).isNull() | t.isin("", *rules.MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The cell text when it is not missing, else null."""
    return F.when(~is_missing(c), col(c))


def matches(c: Column | str, regex: str) -> Column:
    """Non-null boolean: the cell is not missing and contains ``regex``."""
    return F.coalesce(may_match(c, regex) & ~is_missing(c) & col(c).rlike(pattern(regex)), F.lit(False))


def may_match(c: Column | str, regex: str) -> Column:
    """False only for texts without any of the words that each match of ``regex`` needs (``rules.WORDS``).

    Searching long texts takes far longer than looking for plain words.  Some other
    characters equal ASCII letters when case is ignored (the Kelvin sign is a K), so
    true for every text that isn't plain ASCII.
    """
    if regex not in rules.WORDS:
        return F.lit(True)
    possible = F.octet_length(col(c)) != F.length(col(c))
    for word in rules.WORDS[regex]:
        possible = possible | F.lower(col(c)).contains(word)
    return possible


def decimal_value(c: Column | str) -> Column:
    """The trimmed text read as a decimal number, null when it is not one."""
    t = trim_u(c)
    return F.when(t.rlike(rules.DECIMAL_TEXT), t.try_cast("double"))


def whole_int(d: Column) -> Column:
    """A double as an int when it is a whole number in int range, else null."""
    return F.when((F.abs(d) < F.lit(2147483648.0)) & ((d % 1) == 0), d.cast("int"))


def build_year(c: Column | str) -> Column:
    """Build year: a whole decimal number gives that year; junk or fractions give null."""
    return whole_int(decimal_value(c))


def is_numeric_text(c: Column | str) -> Column:
    """True when the text, commas removed and trimmed, is a number as float() reads it."""
    t = trim_u(F.regexp_replace(col(c), ",", ""))
    return F.coalesce(t.rlike(rules.NUMERIC_TEXT), F.lit(False))


def edition_key(file_name: Column | str) -> Column:
    """Edition of a file: first ``20dddd`` in its name; else first ``20dd`` times 100; else 0."""
    name = col(file_name)
    six = F.regexp_substr(name, F.lit("20[0-9]{4}")).try_cast("int")
    four = F.regexp_substr(name, F.lit("20[0-9]{2}")).try_cast("int") * 100
    return F.coalesce(six, four, F.lit(0))


def file_stem(file_name: Column | str) -> Column:
    """The file name without its last suffix, case kept."""
    return F.regexp_replace(col(file_name), r"\.[^.]*$", "")


def normalise_id(c: Column | str) -> Column:
    """An id as text: trimmed, one trailing ``.0`` removed (``123.0`` and ``123`` agree)."""
    t = trim_u(c)
    return F.when(col(c).contains(".0"), F.regexp_replace(t, r"\.0$", "")).otherwise(t)


def nan_fill(c: Column | str) -> Column:
    """Missing key parts become the text ``nan``; other text is kept as is."""
    return F.when(is_missing(c), F.lit("nan")).otherwise(col(c))


def server_key(has_system_id: Column, has_site_id: Column, has_name: Column,
               system_id: Column | str = "system_id", name: Column | str = "name",
               site_id: Column | str = "site_id", record_no: Column | str = "record_no") -> Column:
    """Identity of a system within an edition file; the recipe depends on the file's roles.

    System id if the file has one; else ``name::site_id``; else the name; else the
    record position.  The ``has_*`` flags are per file, never per row.
    """
    return (F.when(has_system_id, F.when(is_missing(system_id), F.lit("nan"))
                   .otherwise(normalise_id(system_id)))
            .when(has_site_id, F.concat(nan_fill(name), F.lit("::"), nan_fill(site_id)))
            .when(has_name, nan_fill(name))
            .otherwise(col(record_no).cast("string")))


def growth_label(current: Column, previous: Column) -> tuple[Column, Column]:
    """Change on the previous value as ``(label, percent)``.

    Null for no previous value or 0 to 0; ``new`` for 0 to n; otherwise
    ``p = (current - previous) / previous * 100`` rounded half to even, signed
    (``+0%`` and ``-0%`` occur for tiny changes).
    """
    cur = current.cast("double")
    prev = previous.cast("double")
    p = (cur - prev) / prev * F.lit(100.0)
    whole = F.rint(F.abs(p)).cast("long").cast("string")
    label = (F.when(previous.isNull(), F.lit(None).cast("string"))
             .when((prev == 0) & (cur == 0), F.lit(None).cast("string"))
             .when(prev == 0, F.lit("new"))
             .when(p > 0, F.concat(F.lit("+"), whole, F.lit("%")))
             .when(p < 0, F.concat(F.lit("-"), whole, F.lit("%")))
             .otherwise(F.lit("0%")))
    pct = F.when(previous.isNotNull() & (prev != 0), p)
    return label, pct


def share_label(count: Column, total: Column) -> tuple[Column, Column]:
    """Share of a total as ``(label, percent)``: rounded half to even, ``0%`` when either is 0."""
    value = F.rint(count.cast("double") / total.cast("double") * F.lit(100.0))
    zero = (count == 0) | (total == 0) | count.isNull() | total.isNull()
    pct = F.when(zero, F.lit(0.0)).otherwise(value)
    label = F.when(zero, F.lit("0%")).otherwise(F.concat(value.cast("long").cast("string"), F.lit("%")))
    return label, pct
