"""Classification rules as built-in Spark ``Column`` expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeplan import rules
from lakeplan.functions.text import _col, strip_ws


def contains_any(c, words: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``words`` as a substring."""
    c = _col(c)
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def table_class(
    name,
    fact_keywords: Iterable[str] = rules.FACT_KEYWORDS,
    dimension_keywords: Iterable[str] = rules.DIMENSION_KEYWORDS,
    overrides: Mapping[str, str] = rules.TABLE_CLASS_OVERRIDES,
) -> Column:
    """``HECHO``, ``DIMENSION`` or ``OTRO`` for a table name.

    An exact-name override wins.  Otherwise substrings of the lower-cased
    name are tested, fact keywords first; so ``Clientes`` is a fact through
    ``ie``.  The label depends on the name only.
    """
    name = _col(name)
    low = F.lower(name)
    by_keyword = (
        F.when(contains_any(low, fact_keywords), F.lit("HECHO"))
        .when(contains_any(low, dimension_keywords), F.lit("DIMENSION"))
        .otherwise(F.lit("OTRO"))
    )
    if not overrides:
        return by_keyword
    pairs = []
    for k, v in overrides.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), name), by_keyword)


def edge_class(table_from, table_to, marker: str = rules.TECHNICAL_EDGE_MARKER) -> Column:
    """``tecnica`` when either end names an automatic date table, else ``negocio``."""
    technical = F.coalesce(_col(table_from).contains(marker), F.lit(False)) | F.coalesce(
        _col(table_to).contains(marker), F.lit(False)
    )
    return F.when(technical, F.lit("tecnica")).otherwise(F.lit("negocio"))


def is_technical_table(name, prefixes: Iterable[str] = rules.TECHNICAL_TABLE_PREFIXES) -> Column:
    """True for automatic date tables, by case-sensitive name prefix."""
    out = F.lit(False)
    for p in prefixes:
        out = out | _col(name).startswith(p)
    return out


def entity_kind(table_class_label) -> Column:
    """``fact``, ``dimension``, ``referencia`` or ``desconocida`` from a table class."""
    c = _col(table_class_label)
    low = F.lower(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit("desconocida"))
        .when(low.contains("hecho"), F.lit("fact"))
        .when(low.contains("dimension"), F.lit("dimension"))
        .otherwise(F.lit("referencia"))
    )


def is_key_candidate(name, tokens: Iterable[str] = rules.KEY_TOKENS) -> Column:
    """True when the first or last ``_`` token of the name is a key word."""
    alt = "|".join(tokens)
    pattern = rf"^({alt})(_|$)|_({alt})$"
    return F.coalesce(F.lower(strip_ws(name)).rlike(pattern), F.lit(False))


def is_temporal(
    name,
    type_label,
    types: Iterable[str] = rules.TEMPORAL_TYPES,
    hints: Iterable[str] = rules.TEMPORAL_NAME_HINTS,
) -> Column:
    """True for a temporal type or a name that hints at time."""
    by_type = F.coalesce(F.lower(_col(type_label)).isin(list(types)), F.lit(False))
    by_name = F.coalesce(contains_any(F.lower(_col(name)), hints), F.lit(False))
    return by_type | by_name
