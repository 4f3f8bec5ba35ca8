"""Scalar rules of the catalog as built-in Spark column expressions."""

from lakeplan.functions.labels import (
    contains_any,
    edge_class,
    entity_kind,
    is_key_candidate,
    is_technical_table,
    is_temporal,
    table_class,
)
from lakeplan.functions.text import (
    blank_to_null,
    clean_dax,
    iso_micros_from_ns,
    is_known_type,
    normalize_identifier,
    normalize_text,
    normalize_type,
    ntz_from_ns,
    split_reference,
    strip_ws,
    text_after,
    unquote,
    version_stamp,
)

__all__ = [
    "blank_to_null",
    "clean_dax",
    "contains_any",
    "edge_class",
    "entity_kind",
    "is_key_candidate",
    "is_known_type",
    "is_technical_table",
    "is_temporal",
    "iso_micros_from_ns",
    "normalize_identifier",
    "normalize_text",
    "normalize_type",
    "ntz_from_ns",
    "split_reference",
    "strip_ws",
    "table_class",
    "text_after",
    "unquote",
    "version_stamp",
]
