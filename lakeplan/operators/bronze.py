"""Bronze tables from their specification: one agreed type per field, typed landing, and rescue of what does not fit."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Canonical type labels that a Bronze field can have, and their Spark types.
FIELD_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "double": T.DoubleType(),
    "decimal(38,10)": T.DecimalType(38, 10),
    "decimal(18,4)": T.DecimalType(18, 4),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampNTZType(),
    "date": T.DateType(),
    "binary": T.BinaryType(),
    "string": T.StringType(),
}
RESCUED = "rescatado"


def agreed_fields(spec: DataFrame) -> DataFrame:
    """One row per field of every Bronze table, with the type on which all its declarations agree.

    Objects of an area, and fields of an object, are the same if only letter case
    differs; the smallest name stands for all.  Without agreement, and for labels
    that are no field type, the type is ``string``, which holds every raw value.
    """
    named = spec.filter(F.col("bronze_objeto").isNotNull() & F.col("bronze_campo").isNotNull()).withColumns(
        {"_o": F.lower("bronze_objeto"), "_c": F.lower("bronze_campo")}
    )
    fields = named.groupBy("area_id", "_o", "_c").agg(
        F.min("bronze_objeto").alias("_name"),
        F.min("bronze_campo").alias("bronze_campo"),
        F.min("tipo_dato_canon").alias("_least"),
        F.max("tipo_dato_canon").alias("_most"),
        F.count_distinct("pbix_source").alias("n_modelos"),
    )
    objects = fields.groupBy("area_id", "_o").agg(F.min("_name").alias("bronze_objeto"))
    differ = F.coalesce(F.col("_least") != F.col("_most"), F.lit(False))
    usable = ~differ & F.col("_least").isin(list(FIELD_TYPES))
    return fields.join(objects, ["area_id", "_o"]).select(
        "area_id",
        "bronze_objeto",
        "bronze_campo",
        F.when(usable, F.col("_least")).otherwise("string").alias("tipo"),
        differ.alias("conflicto"),
        "n_modelos",
    )


def catalog_name(name: str) -> str:
    """A name that Spark's catalog takes: other characters than ASCII letters, digits and '_' as ``_x`` and their code."""
    return re.sub(r"[^a-z0-9_]", lambda c: f"_x{ord(c[0]):x}_", name.lower())


def create_tables(spark: SparkSession, fields: DataFrame, database: str) -> dict[tuple[str, str], str]:
    """Create an empty Parquet table in ``database`` for every area and object; their names in the catalog.

    Only names and types travel to the driver, one table at a time.  The area and
    the object as specified are kept as table properties.  A table that is there
    already stays as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = fields.groupBy("area_id", "bronze_objeto").agg(F.sort_array(F.collect_list(F.struct("bronze_campo", "tipo"))).alias("campos"))
    created = {}
    for row in tables.toLocalIterator():
        name = f"`{database}`.`{catalog_name(row['area_id'])}__{catalog_name(row['bronze_objeto'])}`"
        columns = ", ".join(f"`{c.replace('`', '``')}` {FIELD_TYPES[t].simpleString()}" for c, t in row["campos"])
        origin = ", ".join(f"{key!r} = {_quoted(row[key])}" for key in ("area_id", "bronze_objeto"))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet TBLPROPERTIES ({origin})")
        created[row["area_id"], row["bronze_objeto"]] = name
    return created


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: How texts are written that fit a type.  Spark's own casts also take others, such as '1d' for 1.0.
_WHOLE = r"^\s*[+-]?\d+\s*$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_FORMS = {T.ByteType: _WHOLE, T.ShortType: _WHOLE, T.IntegerType: _WHOLE, T.LongType: _WHOLE, T.DoubleType: rf"{_NUMBER}|^(NaN|-?Infinity)$"}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def typed(text: Column, kind: T.DataType) -> Column:
    """A text as a value of a type; null where it does not fit without loss."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BinaryType):
        return text.cast(kind)
    if isinstance(kind, T.TimestampNTZType):
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).cast(kind)
    value = text.try_cast(kind)
    if isinstance(kind, T.DateType):
        return F.when(value.cast("string") == text, value)
    if isinstance(kind, T.DecimalType):
        digits = F.length(F.regexp_extract(text, r"\.(\d*?)0*\s*$", 1))
        return F.when(text.rlike(_NUMBER) & ~text.rlike("[eE]") & (digits <= kind.scale), value)
    return F.when(text.rlike(_FORMS[type(kind)]), value) if type(kind) in _FORMS else value


def land_typed(raw: DataFrame, spec: Iterable[tuple[str, str]]) -> DataFrame:
    """Text columns as the fields of a specification, with every value that does not fit in ``rescatado``.

    ``spec`` lists field names with canonical type labels; labels that are no field
    type mean text.  Fields missing from ``raw`` are null.  ``rescatado`` maps names
    to unchanged texts: those that do not fit their type, and those of columns that
    the specification does not name.  It is null when everything fits.
    """
    spec = [(name, FIELD_TYPES.get(label, T.StringType())) for name, label in spec]
    present = {name.lower(): name for name in raw.columns}
    fields, rescued = [], []

    def column(name: str) -> Column:
        return F.col(f"`{name.replace('`', '``')}`")

    for name, kind in spec:
        source = present.pop(name.lower(), None)
        value = F.lit(None).cast(kind) if source is None else typed(column(source), kind)
        fields.append(value.alias(name))
        if source is not None and not isinstance(kind, T.StringType):
            rescued.append(F.struct(F.lit(name).alias("key"), F.when(value.isNull(), column(source)).alias("value")))
    rescued += [F.struct(F.lit(name).alias("key"), column(name).alias("value")) for name in present.values()]
    if not rescued:
        return raw.select(*fields, F.lit(None).cast("map<string,string>").alias(RESCUED))
    left = F.filter(F.array(*rescued), lambda e: e["value"].isNotNull())
    return raw.select(*fields, F.when(F.size(left) > 0, F.map_from_entries(left)).alias(RESCUED))


def rescue_report(landed: DataFrame, by: str) -> DataFrame:
    """How many values of each field were rescued, for every value of the column ``by``."""
    return landed.select(by, F.explode(F.map_keys(RESCUED)).alias("campo")).groupBy(by, "campo").agg(F.count(F.lit(1)).alias("valores"))
