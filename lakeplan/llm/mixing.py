"""Mixing sources to target weights with Sainte-Laguë quotas of equal blocks.

Every source gets a target in words: a share by weight, but never more than
``most`` times what it holds.  The mix is counted out in blocks of equal size.
Highest quotients (target / 1, / 3, / 5, ...) give each source a whole number
of blocks, and then each of its shards.  A shard lays its documents in a seeded
order and takes blocks from the start, round and round until its quota is full.

Only DataFrame operations are used.  Large sources are split into many shards,
so none is worked on by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeplan.session import stage

#: Weights of the sources in order of name, repeated.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each word of the input.
RATIO = 1.5
#: How often a word can be taken.
MOST = 2
BLOCK_WORDS = 64
#: Documents in a shard, about.
SHARD_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, ratio: float = RATIO, most: int = MOST) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The level L solves sum(min(most * size, L * weight)) = ratio * sum(size).
    With sources in order of most * size / weight, each place k gives a lower
    bound of L, (total - limits before k) / weights from k on; the largest is L.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sources.withColumns({"_weight": F.get(F.array(*map(F.lit, weights)), nth), "_limit": F.col("source_size") * most})
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_limit")
    others = F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * ratio
    level = F.max("_bound").over(Window.partitionBy())
    return (
        limited.withColumn("_bound", (total - before) / others)
        .withColumn("target", F.least(F.col("_limit").cast("double"), level * F.col("_weight")))
        .drop("_weight", "_limit", "_bound")
    )


def apportion(parties: DataFrame, votes: Column, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Add ``blocks``: each party's share of the ``seats`` of its group, by highest quotients votes / (2k - 1).

    A party's result is its votes over a common divisor, rounded, and the
    divisor is known up to half a seat for each party.  So only the few
    quotients in that range have to be ranked, however many seats there are.
    Ties go by ``order``.
    """
    group = Window.partitionBy(*within)
    ideal = F.col("_votes") / F.sum("_votes").over(group)
    slack = ideal * F.count("*").over(group) / 2 + 0.5
    ranged = parties.withColumns({"_votes": votes.cast("double"), "_seats": seats}).withColumns(
        {
            "_sure": F.coalesce(F.greatest(F.floor(ideal * F.col("_seats") - slack), F.lit(0)), F.lit(0)),
            "_last": F.coalesce(F.ceil(ideal * F.col("_seats") + slack), F.lit(1)),
        }
    )
    left = ranged.withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    rivals = left.withColumn("_k", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_last", F.col("_sure") + 1))))
    by_quotient = group.orderBy((F.col("_votes") / (2 * F.col("_k") - 1)).desc(), *order)
    won = (F.row_number().over(by_quotient) <= F.col("_left")) & (F.col("_votes") > 0)
    return (
        rivals.withColumn("_won", won.cast("long"))
        .groupBy(*parties.columns, "_sure")
        .agg(F.sum("_won").alias("_more"))
        .withColumn("blocks", F.col("_sure") + F.col("_more"))
        .drop("_sure", "_more")
    )


def plan_mix(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    ratio: float = RATIO,
    most: int = MOST,
    block_words: int = BLOCK_WORDS,
    shard_rows: int = SHARD_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Per source its target and number of shards, and per shard the words that it gives.

    ``sizes`` has ``source``, ``size`` and ``place`` (a seeded hash) of each document.
    """
    held = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / shard_rows).alias("shards"))
    targets = source_targets(held, weights, ratio, most)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(targets, F.col("target"), seats, [], ["source"]).withColumnRenamed("blocks", "source_blocks")
    shards = (
        in_shards(sizes, sources)
        .groupBy("source", "shard", "source_blocks")
        .agg(F.sum("size").alias("shard_size"))
        .transform(lambda df: apportion(df, F.col("shard_size"), F.col("source_blocks"), ["source"], ["shard"]))
        .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", F.least(F.col("blocks") * block_words, F.col("shard_size") * most).alias("quota"))
    )
    return sources, shards


def in_shards(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add what is known of each document's source, and its ``shard``."""
    known = sources.withColumnRenamed("source", "_source")
    return (
        docs.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("shard", F.pmod("place", "shards"))
    )


def take_words(docs: DataFrame, sources: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``taken``: how many words of each document the mix takes, repeats counted."""
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    laid = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = F.coalesce(F.floor(F.col("quota") / F.col("shard_size")), F.lit(0))
    # The last round takes the shard's first words only.
    rest = F.col("quota") - rounds * F.col("shard_size") - (F.sum("size").over(laid) - F.col("size"))
    return in_shards(docs, sources).join(shards, same).withColumn("taken", F.col("size") * rounds + F.greatest(F.lit(0), F.least(rest, F.col("size"))))


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's ``size`` in words and its seeded ``place``."""
    return docs.withColumns({"size": word_count(F.col("text")), "place": F.xxhash64(F.lit(seed), "doc_id", "text")})


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it.

    Null texts have no words.  Null is a source of its own, last in order.
    Repeated rows are separate documents; an empty table gives no rows.
    """
    sizes = stage(measured(docs.select("doc_id", "text", "source"), seed).drop("text"), "mix-sizes")
    return take_words(sizes, *plan_mix(sizes)).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, to the nearest whole one.

    Columns are those of ``docs``; documents without words are not taken.
    """
    sizes = stage(measured(docs.select("doc_id", "text", "source"), seed).drop("text"), "mix-sizes")
    # Other columns travel in a struct, so that their names cannot clash with those added here.
    rows = measured(docs.select("doc_id", "text", "source", F.struct("*").alias("row")), seed).drop("text")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = take_words(rows, *plan_mix(sizes)).filter("taken > 0").withColumn("_again", F.explode(F.array_repeat(F.lit(0), times)))
    return taken.select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_report(spark.read.parquet(f"{folder}/documents.parquet"))
