"""History policies applied to real rows: append-only, type 1, type 2, as-of lookup.

None of these needs MERGE: every change is a new version written beside the
one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _struct_of(df: DataFrame, cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Type 1: the row with the greatest ``order`` per key.

    ``max_by`` over a struct is a partial aggregate: each task keeps one row
    per key before the shuffle, so hot keys and replays shrink early.
    """
    cols = df.columns
    best = df.groupBy(*keys).agg(F.max_by(_struct_of(df, cols), F.struct(*[F.col(o) for o in order])).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key (the first version ever seen)."""
    cols = df.columns
    best = df.groupBy(*keys).agg(F.min_by(_struct_of(df, cols), F.struct(*[F.col(o) for o in order])).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def append_only(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to append: unseen keys only, the earliest row of each.

    Appending the result to ``target`` twice changes nothing, since the
    second time every key is already present.
    """
    first = earliest_per_key(batch, keys, order)
    return first.join(target.select(*keys).distinct(), on=list(keys), how="left_anti").select(*batch.columns)


def scd2(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked: Sequence[str],
    valid_from: str,
    out_from: str = "valid_from",
    out_to: str = "valid_to",
) -> DataFrame:
    """Type 2 history: one version per change of the tracked values.

    Exact repeats count once.  Rows are ordered per key by ``order``; a row
    whose tracked values equal the previous row's (nulls equal) is dropped.
    Each kept row is valid from its ``valid_from`` until the next kept
    row's, and the last one is current.
    """
    distinct = changes.distinct()
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = _struct_of(distinct, tracked)
    same = F.lag(prev).over(w).eqNullSafe(prev)
    kept = distinct.withColumn("_same", F.coalesce(same, F.lit(False))).filter(~F.col("_same")).drop("_same")
    nxt = F.lead(F.col(valid_from)).over(w)
    return kept.withColumns(
        {
            out_from: F.col(valid_from),
            out_to: nxt,
            "is_current": nxt.isNull() & F.lead(F.lit(1)).over(w).isNull(),
        }
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    event_time: str,
    keep: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Attach to each fact row the version valid at its event time, or nulls.

    A range condition on a hot key alone would compare every fact of that
    key with every version of it in one task.  Closed versions are therefore
    exploded into the calendar months they cover and joined on (key,
    month); the open, current version of each key is joined on the key with
    at most one candidate per key.  At most one version matches, since the
    versions of a key never overlap.
    """
    f = facts.withColumn("_mes", F.trunc(F.col(event_time), "month"))
    closed = versions.filter(F.col(valid_to).isNotNull()).select(
        F.col(version_key).alias("_ck"),
        F.col(valid_from).alias("_cvf"),
        F.col(valid_to).alias("_cvt"),
        *[F.col(c).alias(f"_c_{c}") for c in keep],
        F.explode(
            F.sequence(
                F.trunc(F.col(valid_from), "month"),
                F.trunc(F.col(valid_to), "month"),
                F.expr("interval 1 month"),
            )
        ).alias("_cmes"),
    )
    on_closed = (
        (F.col(fact_key) == F.col("_ck"))
        & (F.col("_mes") == F.col("_cmes"))
        & (F.col("_cvf") <= F.col(event_time))
        & (F.col(event_time) < F.col("_cvt"))
    )
    current = versions.filter(F.col(valid_to).isNull()).select(
        F.col(version_key).alias("_ok"),
        F.col(valid_from).alias("_ovf"),
        *[F.col(c).alias(f"_o_{c}") for c in keep],
    )
    on_open = (F.col(fact_key) == F.col("_ok")) & (F.col("_ovf") <= F.col(event_time))
    joined = f.join(closed, on=on_closed, how="left").join(current, on=on_open, how="left")
    from_closed = F.col("_cvf").isNotNull()
    return joined.select(
        *[F.col(c) for c in facts.columns],
        *[F.when(from_closed, F.col(f"_c_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in keep],
    )
