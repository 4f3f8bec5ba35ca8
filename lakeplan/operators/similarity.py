"""Set similarity between models: exact Jaccard joins and MinHash LSH.

Neither compares every pair of models.  The exact join uses prefix
filtering: with elements ordered rarest first, two sets with Jaccard >= t
must share an element among the first ``|S| - ceil(t*|S|) + 1`` of each, so
candidate pairs come only from rare shared elements, and popular names (a
calendar table in every model) never pair everything with everything.
Candidates are then verified exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeplan.operators.graph import connected_components, undirected
from lakeplan.session import stage


def exact_jaccard(sets: DataFrame, group: Sequence[str], threshold: float, parts: DataFrame | None = None) -> DataFrame:
    """Pairs (a < b) of sets in the same group with Jaccard >= ``threshold``.

    ``sets`` has ``group + [member, element]``, one row per distinct element
    of a set.  Returns ``group + [a, b, comunes, jaccard]``.  With ``parts``
    (``group + [member, part]``) only pairs of different parts are compared.
    """
    group = list(group)
    freq = sets.groupBy(*group, "element").agg(F.count(F.lit(1)).alias("freq"))
    sized = sets.join(freq, on=[*group, "element"]).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*group, "member"))
    )
    w = Window.partitionBy(*group, "member").orderBy("freq", "element")
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)) + 1
    prefixes = sized.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= prefix_len)
    prefixes = prefixes.withColumn("part", F.lit(None)) if parts is None else prefixes.join(parts, on=[*group, "member"])
    pa = prefixes.select(*group, "element", F.col("member").alias("a"), F.col("n").alias("na"), F.col("part").alias("part_a"))
    pb = prefixes.select(*group, "element", F.col("member").alias("b"), F.col("n").alias("nb"), F.col("part").alias("part_b"))
    if parts is None:
        met = pa.join(pb, on=[*group, "element"])
    else:
        # Through the other parts that hold the element, so that members of one part never meet.
        others = pb.select(*group, "element", "part_b").distinct()
        met = pa.join(others, on=[*group, "element"]).filter("part_a != part_b").join(pb, on=[*group, "element", "part_b"])
    candidates = (
        met.filter(F.col("a") < F.col("b"))
        .filter(F.least("na", "nb") >= F.greatest("na", "nb") * F.lit(threshold) - F.lit(1e-9))
        .select(*group, "a", "b", "na", "nb")
        .distinct()
    )
    return _verified(candidates, sets, group, threshold)


def _verified(candidates: DataFrame, sets: DataFrame, group: list[str], threshold: float) -> DataFrame:
    """The candidate pairs (``group + [a, b, na, nb]``) whose exact Jaccard reaches the threshold."""
    ea = sets.select(*group, F.col("member").alias("a"), "element")
    eb = sets.select(*group, F.col("member").alias("b"), "element")
    common = (
        candidates.join(ea, on=[*group, "a"])
        .join(eb, on=[*group, "b", "element"])
        .groupBy(*group, "a", "b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("comunes"))
    )
    jac = F.col("comunes") / (F.col("na") + F.col("nb") - F.col("comunes"))
    return common.select(*group, "a", "b", F.col("comunes").cast("long").alias("comunes"), jac.alias("jaccard")).filter(
        F.col("jaccard") >= threshold
    )


def minhash_signatures(sets: DataFrame, group: Sequence[str], num_hashes: int = 128, seed: int = 7) -> DataFrame:
    """MinHash signature (array of ``num_hashes`` longs) of every set.

    Each hash is xxhash64 of (seed, i, element); the minimum per set is a
    partial aggregate, so a set is never gathered in one place.
    """
    group = list(group)
    mins = [F.min(F.xxhash64(F.lit(seed), F.lit(i), F.col("element"))).alias(f"h{i}") for i in range(num_hashes)]
    agg = sets.groupBy(*group, "member").agg(*mins, F.count(F.lit(1)).alias("n"))
    return agg.select(*group, "member", "n", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def lsh_pairs(signatures: DataFrame, group: Sequence[str], bands: int = 32, min_estimate: float = 0.5) -> DataFrame:
    """Candidate pairs sharing any LSH band, with the MinHash Jaccard estimate.

    Only sets whose band hashes collide meet in a join; the estimate is the
    fraction of equal signature positions.
    """
    group = list(group)
    num_hashes = None
    first = signatures.select(F.size("sig")).first()
    if first is not None:
        num_hashes = first[0]
    if not num_hashes:
        return signatures.select(*group, F.col("member").alias("a"), F.col("member").alias("b"), F.lit(0.0).alias("jaccard_aprox")).limit(0)
    rows = num_hashes // bands
    banded = signatures.select(
        *group,
        "member",
        "sig",
        F.posexplode(
            F.array(*[F.xxhash64(F.slice("sig", j * rows + 1, rows)) for j in range(bands)])
        ).alias("band", "bucket"),
    )
    a = banded.select(*group, "band", "bucket", F.col("member").alias("a"), F.col("sig").alias("sa"))
    b = banded.select(*group, "band", "bucket", F.col("member").alias("b"), F.col("sig").alias("sb"))
    pairs = a.join(b, on=[*group, "band", "bucket"]).filter(F.col("a") < F.col("b")).select(*group, "a", "b", "sa", "sb")
    pairs = pairs.dropDuplicates([*group, "a", "b"])
    equal = F.size(F.filter(F.arrays_zip("sa", "sb"), lambda z: z["sa"] == z["sb"]))
    est = (equal / F.lit(float(num_hashes))).alias("jaccard_aprox")
    return pairs.select(*group, "a", "b", est).filter(F.col("jaccard_aprox") >= min_estimate)


def _near_neighbours(sets: DataFrame, group: list[str], bands: int = 4, rows: int = 2) -> DataFrame:
    """Likely similar pairs: each set and the one before it, by size, among those that share a MinHash band.

    At most ``bands`` pairs a set, however many sets are alike.
    """
    sigs = minhash_signatures(sets, group, bands * rows)
    buckets = F.array(*[F.xxhash64(F.slice("sig", j * rows + 1, rows)) for j in range(bands)])
    order = Window.partitionBy(*group, "band", "bucket").orderBy("n", "member")
    banded = sigs.select(*group, "member", "n", F.posexplode(buckets).alias("band", "bucket"))
    found = banded.withColumn("before", F.lag(F.struct("member", "n")).over(order)).filter("before IS NOT NULL")
    return found.select(*group, F.col("before.member").alias("a"), F.col("member").alias("b"), F.col("before.n").alias("na"), F.col("n").alias("nb")).distinct()


def families(sets: DataFrame, group: Sequence[str], threshold: float) -> DataFrame:
    """Each set's family (``group + [member, familia]``): what links of Jaccard >= ``threshold`` lead to, named after its smallest member.

    Equal sets are compared once.  Links of likely neighbours join most of a
    family first, and only sets that are still in different families are
    compared after that, so a family of n sets doesn't cost n * n comparisons.
    """
    group = list(group)
    key = [*group, "member"]
    sets = stage(sets, "sets")
    prints = sets.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64(F.lit(i), F.col("element"))).alias(f"f{i}") for i in range(3)])
    alike = [*group, "n", "f0", "f1", "f2"]
    same = stage(prints.join(prints.groupBy(*alike).agg(F.min("member").alias("same")), on=alike).select(*key, "same"), "equal_sets")
    kinds = same.filter(F.col("member") == F.col("same")).select(*key)
    sets = stage(sets.join(kinds, on=key, how="left_semi"), "different_sets")
    near = _verified(_near_neighbours(sets, group), sets, group, threshold)
    nodes = kinds.withColumnRenamed("member", "node")
    first = connected_components(nodes, undirected(near, group), group)
    first = stage(first.select(*group, F.col("node").alias("member"), F.col("label").alias("part")), "parts")
    links = exact_jaccard(sets, group, threshold, first).select(*group, "a", "b")
    last = connected_components(nodes, undirected(links.unionByName(first.select(*group, F.col("part").alias("a"), F.col("member").alias("b"))), group), group)
    return same.join(last.select(*group, F.col("node").alias("same"), F.col("label").alias("familia")), on=[*group, "same"]).select(*key, "familia")


def content_fingerprints(files: DataFrame, member: Sequence[str], parts: Sequence[str]) -> DataFrame:
    """An order-independent fingerprint of each member's multiset of files.

    Each file contributes the SHA-256 of its parts; the member's fingerprint
    is the file count plus four 60-bit sums of hash slices (240 bits), so
    equal contents give equal fingerprints without collecting any file list.
    """
    member = list(member)
    h = F.sha2(F.concat_ws("\u0000", *[F.col(p) for p in parts]), 256)
    slices = [F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(4)]
    with_h = files.select(*member, *[s.alias(f"s{i}") for i, s in enumerate(slices)])
    return with_h.groupBy(*member).agg(
        F.count(F.lit(1)).alias("n_files"), *[F.sum(f"s{i}").alias(f"f{i}") for i in range(4)]
    )


def duplicate_groups(files: DataFrame, member: Sequence[str]) -> DataFrame:
    """Members whose (kind, file_name, text) file sets are equal to another member's.

    One row per member of a group of two or more: ``grupo`` is the group's
    smallest ``pbix_source`` and ``n_modelos`` its size.  Members are grouped
    by content fingerprint, so only members with equal contents meet.
    """
    member = list(member)
    prints = content_fingerprints(files, member, ["kind", "file_name", "text"])
    fp = ["n_files", "f0", "f1", "f2", "f3"]
    groups = (
        prints.groupBy(*fp)
        .agg(F.min("pbix_source").alias("grupo"), F.count(F.lit(1)).alias("n_modelos"))
        .filter(F.col("n_modelos") >= 2)
    )
    return prints.join(groups, on=fp).select(*member, "grupo", "n_modelos")
