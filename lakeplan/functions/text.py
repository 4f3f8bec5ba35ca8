"""Text rules as built-in Spark ``Column`` expressions.

Every function here compiles to JVM-side expressions (regexp_replace,
substring_index, ...), so it stays inside whole-stage code generation and
never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeplan import rules

# White space as Python's str.isspace sees it: tab to carriage return, the
# four ASCII information separators, space, NEL, NBSP and the Unicode space
# separators.  Plain ``\s`` misses NBSP and Spark's ``trim`` only removes
# spaces, so every strip goes through this explicit class.
WS = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_STRIP = r"^" + WS + r"+|" + WS + r"+$"
_RUNS = WS + r"+"
# Line breaks that end a line in a model file.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space; inner white space is kept."""
    return F.regexp_replace(_col(c), _STRIP, "")


def normalize_text(c) -> Column:
    """Collapse every white space run to one space and strip; null stays null."""
    return strip_ws(F.regexp_replace(_col(c), _RUNS, " "))


def blank_to_null(c) -> Column:
    """Read an empty string as null, as a stored sheet cell would be."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def normalize_identifier(c) -> Column:
    """Lower-case ASCII snake case.

    Each run of characters outside ``a-z0-9`` becomes one ``_`` and
    underscores are trimmed at both ends.  Accents are not folded, so
    ``Año`` gives ``a_o``; ``%`` gives the empty string; null stays null.
    """
    snake = F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(snake, r"^_+|_+$", "")


def _type_map(type_map: dict[str, str]) -> Column:
    pairs = []
    for k, v in type_map.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def normalize_type_label(c) -> Column:
    """White-space-normalised, lower-cased type label (the lookup key)."""
    return F.lower(normalize_text(c))


def normalize_type(c, type_map: dict[str, str] = rules.TYPE_MAP) -> Column:
    """Map a source data type label to its canonical label.

    Unknown labels pass through normalised and lower-cased; null stays null.
    """
    key = normalize_type_label(c)
    return F.coalesce(F.try_element_at(_type_map(type_map), key), key)


def is_known_type(c, type_map: dict[str, str] = rules.TYPE_MAP) -> Column:
    """True when the normalised label is one of the mapped source labels."""
    key = normalize_type_label(c)
    return F.coalesce(key.isin(list(type_map)), F.lit(False))


def unquote(c) -> Column:
    """Strip, then remove one pair of wrapping single quotes."""
    return F.regexp_replace(strip_ws(c), r"(?s)^'(.*)'$", "$1")


# A bracket reference: the table before the first "[", the column up to the final "]".
BRACKET_REFERENCE = r"(?s)^([^\[]*)\[(.*)\]$"
# A dotted reference: split at the last dot.
DOTTED_REFERENCE = r"(?s)^(.*)\.([^.]*)$"


def unquote_stripped(s: Column) -> Column:
    """Remove one pair of wrapping single quotes from an already stripped text."""
    return F.regexp_replace(s, r"(?s)^'(.*)'$", "$1")


def split_reference(c) -> Column:
    """Split a relationship end into ``struct(table, column)``.

    The first rule that applies wins:

    1. it contains ``[`` and ends with ``]``: the table is the text before
       the first ``[`` without trailing dots, the column the text inside;
    2. it has no dot: the table is the whole text, quotes kept, column ``''``;
    3. otherwise split at the last dot, even one inside quotes.

    Rules 1 and 3 strip both parts and remove one pair of wrapping quotes.
    Each branch reads the reference once through a regular expression, so
    the expression stays small even when the optimizer inlines it into
    filters.
    """
    ref = strip_ws(c)
    bracket = ref.rlike(BRACKET_REFERENCE)
    b_table = unquote_stripped(strip_ws(F.regexp_replace(F.regexp_extract(ref, BRACKET_REFERENCE, 1), r"\.+$", "")))
    b_column = unquote_stripped(strip_ws(F.regexp_extract(ref, BRACKET_REFERENCE, 2)))
    d_table = unquote_stripped(strip_ws(F.regexp_extract(ref, DOTTED_REFERENCE, 1)))
    d_column = unquote_stripped(strip_ws(F.regexp_extract(ref, DOTTED_REFERENCE, 2)))
    no_dot = ~ref.contains(".")
    table = F.when(bracket, b_table).when(no_dot, ref).otherwise(d_table)
    column = F.when(bracket, b_column).when(no_dot, F.lit("")).otherwise(d_column)
    return F.struct(table.alias("table"), column.alias("column"))


def clean_dax(c, markers=rules.DAX_CUT_MARKERS) -> Column:
    """Cut a measure's text at the earliest metadata marker and tidy it.

    The cut happens at the leftmost case-sensitive occurrence of any marker,
    even inside a string literal.  The rest is stripped and any leading run
    of ``=`` and white space is removed.
    """
    alternation = "|".join(_escape(m) for m in markers)
    cut = F.regexp_replace(_col(c), r"(?s)(" + alternation + r").*$", "")
    return F.regexp_replace(strip_ws(cut), r"^(=|" + WS + r")+", "")


def _escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def text_after(c, marker: str) -> Column:
    """Stripped text between the first ``marker`` and any second one."""
    return strip_ws(F.split_part(_col(c), F.lit(marker), F.lit(2)))


def version_stamp(ts) -> Column:
    """``yyyyMMdd_HHmmss`` version id of a run timestamp."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")


def ntz_from_ns(ns) -> Column:
    """Nanoseconds since 1970 as a zone-less timestamp truncated to microseconds.

    Built by adding microseconds to the epoch, so the session time zone
    never enters the result.
    """
    micros = F.floor(_col(ns).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_micros_from_ns(ns) -> Column:
    """Nanoseconds since 1970 as UTC text ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    return F.date_format(ntz_from_ns(ns), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
