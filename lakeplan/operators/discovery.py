"""Keys and references found in the data of tables, instead of guessed from names."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeplan.session import stage

#: Relative error of a distinct count by sketch.  A set of columns whose estimate is
#: ten times as far below the number of rows is no key.
SKETCH_ERROR = 0.02
#: Repeated values of a rejected set that are looked at for other sets to reject.
WITNESSES = 200
#: Sketches computed in one pass.
SKETCHES_AT_ONCE = 150
#: One in so many hashes is searched for repeated values first.
EARLY_PART = 16
#: Hashes of repeated rows that are sent to all machines; with more of them all rows are shuffled.
FEW_REPEATED = 1_000_000


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def comparable_columns(df: DataFrame) -> list[str]:
    """Columns that can identify a row: no floating-point numbers, maps or variants."""
    return [f.name for f in df.schema if not isinstance(f.dataType, (T.FloatType, T.DoubleType, T.MapType, T.VariantType))]


def without_repeats(table: DataFrame) -> DataFrame:
    """The rows of a ``table``, each once.

    Only hashes of rows are shuffled to find those that repeat, and whole rows only where they do.
    """
    columns = [_quoted(c) for c in table.columns]
    hashed = table.withColumn("_row", F.xxhash64(*columns))
    repeated = stage(hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_row"), "repeated_rows")
    n = repeated.count()
    if not n:
        return table
    if n > FEW_REPEATED:
        return stage(table.distinct(), "distinct_rows")
    single = hashed.join(F.broadcast(repeated), "_row", "left_anti").select(*columns)
    return stage(single.union(hashed.join(F.broadcast(repeated), "_row", "left_semi").select(*columns).distinct()), "distinct_rows")


def _agreements(rows: DataFrame, columns: tuple[str, ...]) -> set[frozenset[str]]:
    """Sets of columns on which two different rows agree that share their values of ``columns``; none if no rows do.

    Equal values have equal hashes, so only the few rows whose hash repeats are compared.
    Most sets that are no key show it in a small part of the hashes; the others come after it.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    early = F.pmod("_hash", F.lit(EARLY_PART)) == 0
    full = False
    for part in (early, ~early):
        repeated = hashed.filter(part).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").limit(WITNESSES)
        repeated = [r["_hash"] for r in repeated.collect()]  # at most WITNESSES numbers
        found = _equal_columns(hashed.filter(F.col("_hash").isin(repeated)).drop("_hash"), columns) if repeated else set()
        if found:
            return found
        full |= len(repeated) == WITNESSES
    if not full:
        return set()
    # All of them were different values with one hash: compare the values of all rows.
    shared = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n").limit(WITNESSES)
    return _equal_columns(rows.join(F.broadcast(shared), list(columns)), columns)


def _equal_columns(rows: DataFrame, columns: tuple[str, ...]) -> set[frozenset[str]]:
    """For each value of ``columns`` that several rows share, the columns on which the least and the greatest of them agree."""
    row = F.struct(*rows.columns)
    pairs = rows.groupBy(*columns).agg(F.min(row).alias("_least"), F.max(row).alias("_most"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    equal = F.array(*(F.when(F.col(f"_least.{c}") == F.col(f"_most.{c}"), F.lit(c)) for c in rows.columns))
    found = pairs.select(F.array_compact(equal).alias("equal")).distinct().collect()  # about WITNESSES rows at most
    return {frozenset(r["equal"]) for r in found}


def minimal_keys(table: DataFrame, max_columns: int = 3) -> tuple[int, list[tuple[str, ...]]]:
    """The number of rows of a ``table`` without repeated rows, and its smallest sets of columns that are unique and never null.

    Sets are tried by size.  A sketch of each set's distinct values rejects most of
    them at once; the others are counted exactly.  Two rows that share the values of a
    rejected set also reject every other set on which they agree.
    """
    names = {f"c{k}": c for k, c in enumerate(comparable_columns(table))}
    rows = table.select(*(_quoted(c).alias(k) for k, c in names.items()))
    counts = rows.agg(F.count(F.lit(1)).alias("_n"), *map(F.count, names)).first()
    total = counts["_n"]
    usable = [c for c, n in zip(names, counts[1:], strict=True) if n == total]
    rows = rows.select(*usable)
    keys: list[tuple[str, ...]] = []
    agreed: set[frozenset[str]] = set()

    def open_(columns: tuple[str, ...]) -> bool:
        chosen = set(columns)
        return not any(chosen.issuperset(k) for k in keys) and not any(a.issuperset(chosen) for a in agreed)

    for size in range(1, max_columns + 1 if total else 1):
        sets = [c for c in combinations(usable, size) if open_(c)]
        estimates = {}
        for start in range(0, len(sets), SKETCHES_AT_ONCE):
            part = sets[start : start + SKETCHES_AT_ONCE]
            sketches = [F.approx_count_distinct(F.xxhash64(*c), SKETCH_ERROR).alias(f"_{k}") for k, c in enumerate(part)]
            estimates.update(zip(part, rows.agg(*sketches).first(), strict=True))
        likely = [c for c in sets if estimates[c] >= (1 - 10 * SKETCH_ERROR) * total]
        for columns in sorted(likely, key=lambda c: (-estimates[c], c)):
            if open_(columns):
                found = _agreements(rows, columns)
                agreed |= found
                if not found:
                    keys.append(columns)
    return total, [tuple(names[c] for c in key) for key in keys]


def _kind(data_type: T.DataType) -> tuple[str, str] | None:
    """Which columns a column can be compared with, and as what type."""
    if isinstance(data_type, T.IntegralType):
        return "entero", "long"
    if isinstance(data_type, T.StringType):
        return "texto", "string"
    if isinstance(data_type, T.DateType):
        return "fecha", "date"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "instante", "timestamp_ntz"
    return None


def _profile(name: str, rows: DataFrame) -> DataFrame:
    """For each comparable column: its kind, non-null rows, all rows, and a sketch of its distinct values."""
    columns = [(f.name, _kind(f.dataType)) for f in rows.schema if _kind(f.dataType)]

    def sketched(column: str, kind: str) -> Column:
        value = _quoted(column)
        return F.unix_date(value) if kind == "fecha" else F.xxhash64(value) if kind == "instante" else value.cast("long") if kind == "entero" else value

    counts = [
        F.struct(
            F.lit(c).alias("columna"),
            F.lit(kind).alias("clase"),
            F.count(_quoted(c)).alias("filas"),
            F.count(F.lit(1)).alias("todas"),
            F.theta_sketch_agg(sketched(c, kind)).alias("sketch"),
        )
        for c, (kind, _) in columns
    ]
    return rows.agg(F.array(*counts).alias("c")).select(F.lit(name).alias("tabla"), F.inline("c"))


def reference_candidates(tables: Mapping[str, DataFrame], min_used: float) -> list[tuple[str, str, str, str]]:
    """Pairs of a column and a likely key of another table whose sketches allow that it uses enough of the key's values.

    Estimates get five standard errors of leeway, so true references stay.
    """
    profiles = None
    for name, rows in tables.items():
        if any(_kind(f.dataType) for f in rows.schema):
            part = _profile(name, rows)
            profiles = part if profiles is None else profiles.unionByName(part)
    size = F.theta_sketch_estimate("sketch")
    profiles = profiles.withColumn("distintos", size).filter("filas > 0").persist()
    keys = profiles.filter((F.col("filas") == F.col("todas")) & (F.col("distintos") >= (1 - 10 * SKETCH_ERROR) * F.col("todas")))
    keys = keys.select("clase", *(F.col(c).alias(f"k_{c}") for c in ("tabla", "columna", "sketch", "todas", "distintos")))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "k_sketch"))
    leeway = 5 * SKETCH_ERROR * (F.col("distintos") + F.col("k_distintos") - F.col("comunes"))
    pairs = profiles.join(keys, "clase").filter("tabla != k_tabla").withColumn("comunes", shared)
    found = pairs.filter(F.col("comunes") + leeway >= min_used * F.col("k_todas")).select("tabla", "columna", "k_tabla", "k_columna")
    out = sorted(map(tuple, found.collect()))  # names only
    profiles.unpersist()
    return out


def check_reference(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """How many rows of a column have a value in a key, and how much of the key they use; ``unica`` tells if it is one."""
    kind = _kind(child.schema[column].dataType)[1]
    values = child.select(_quoted(column).cast(kind).alias("v")).filter("v is not null").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    keys = parent.groupBy(_quoted(key).cast(kind).alias("v")).agg(F.count(F.lit(1)).alias("k"))
    return values.join(keys, "v", "full").agg(
        F.sum("n").alias("filas"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("huerfanas"),
        F.count_if(F.col("k").isNotNull() & F.col("n").isNotNull()).alias("claves_usadas"),
        F.count("k").alias("claves"),
        (F.max("k") == 1).alias("unica"),
    )


def references(tables: Mapping[str, DataFrame], min_found: float = 0.95, min_used: float = 0.9) -> DataFrame | None:
    """Columns that refer to a key of another table: ``min_found`` of their rows have a value that uses, all together, ``min_used`` of the key.

    Only pairs that sketches leave open are joined.  None if there are none.
    """
    result = None
    for table, column, other, key in reference_candidates(tables, min_used):
        names = zip(("tabla", "columna", "referencia_tabla", "referencia_columna"), (table, column, other, key), strict=True)
        part = check_reference(tables[table], column, tables[other], key).select(*(F.lit(v).alias(n) for n, v in names), "*")
        result = part if result is None else result.unionByName(part)
    if result is None:
        return None
    enough = ((F.col("filas") - F.col("huerfanas")) >= min_found * F.col("filas")) & (F.col("claves_usadas") >= min_used * F.col("claves"))
    return result.filter(F.col("unica") & enough).drop("unica")
