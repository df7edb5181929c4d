"""Near-duplicate texts by SimHash, found with the generalised pigeonhole principle.

The 64 bits are dealt into partitions, with bits that tend to agree in the same one.
Two fingerprints at most t bits apart must agree in some partition up to that
partition's own threshold, whenever the thresholds (-1 for a partition left out) sum to
t - partitions + 1.  Dynamic programming picks the thresholds with the fewest expected
candidates.  Fingerprints that share a probe are compared bit by bit.

A probe shared by very many fingerprints is never compared pair by pair.  Its members
meet at points instead: for t = 2, two fingerprints are linked exactly when one point
lies within one bit of both, and no more than 65 fingerprints lie so near to one point.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tallyfx.llm.components import components
from tallyfx.llm.stored import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PAIRED_ROWS = 64
PARTITIONS = 4
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, A-Z in lower case; repeats count, a text without words has 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[i : i + SHINGLES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of each text as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def computed(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return computed(text)


def bit_partitions(agreement: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the bits into partitions of equal size, each built from bits that agree most with its first."""
    left, size, groups = list(range(len(agreement))), -(-len(agreement) // partitions), []
    while left:
        near = sorted(left, key=lambda b: -agreement[left[0], b] if b != left[0] else -np.inf)
        groups.append(sorted(near[:size]))
        left = [b for b in left if b not in groups[-1]]
    return groups


def thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 up, summing to ``total``, with the least cost; costs[i][t + 1] is that of partition i at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for t, more in enumerate(options, start=-1):
                if so_far + t not in step or cost + more < step[so_far + t][0]:
                    step[so_far + t] = (cost + more, [*chosen, t])
        best = step
    return best[total][1]


def _bits(column: str) -> list[Column]:
    return [F.shiftrightunsigned(column, i).bitwiseAND(F.lit(1)) for i in range(BITS)]


def _plan(prints: DataFrame, max_distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each partition to probe, from statistics over all fingerprints."""
    # One row per bit: how often it is set together with every other bit.
    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            codes = batch["print"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(codes, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"bit": range(BITS), "both": list(both)})

    sums = prints.select("print").mapInPandas(together, "bit int, both array<double>")
    places = [F.sum(F.col("both")[i]).alias(str(i)) for i in range(BITS)]
    rows = sums.groupBy("bit").agg(*places).orderBy("bit").toPandas()
    n = prints.count()
    if not n:
        return []
    both = rows.drop(columns="bit").to_numpy() / n
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    groups = bit_partitions(np.abs((both - np.outer(share, share)) / np.outer(spread, spread)), PARTITIONS)
    masks = [sum(1 << b for b in g) for g in groups]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    values = [prints.groupBy(F.col("print").bitwiseAND(F.lit(m))).agg(F.count("*").cast("double").alias("n")) for m in signed]
    pairs = [v.agg(F.sum(F.col("n") * F.col("n"))).first()[0] for v in values]
    costs = []
    for group, met in zip(groups, pairs):
        probes = [sum(comb(len(group), i) for i in range(t + 1)) for t in range(-1, max_distance + 1)]
        costs.append([0.0] + [(p * met + p * n) for p in probes[1:]])
    chosen = thresholds(costs, max_distance - len(groups) + 1)
    return [(m, t) for m, t in zip(signed, chosen) if t >= 0]


def _flips(mask: int, most: int) -> list[int]:
    """Signed words with at most ``most`` bits of ``mask`` set."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    flips = [sum(c) for k in range(most + 1) for c in combinations(bits, k)]
    return [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]


def _near(prints: DataFrame, radius: int) -> DataFrame:
    """Links of fingerprints that lie within ``radius`` bits of one point."""
    flips = F.array(*[F.lit(f) for f in _flips((1 << BITS) - 1, radius)])
    points = prints.select("print", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("point"))
    met = points.groupBy("point").agg(F.collect_list("print").alias("met")).where(F.size("met") > 1)
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b"))


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join distinct fingerprints (long column ``print``) as all pairs within ``max_distance`` bits do.

    ``max_distance`` is even, so that two linked fingerprints have a point halfway between them.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    plan = _plan(prints, max_distance)
    if not plan:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    probes = []
    for i, (mask, threshold) in enumerate(plan):
        part = F.col("print").bitwiseAND(F.lit(mask))
        flips = F.array(*[F.lit(f) for f in _flips(mask, threshold)])
        keys = F.transform(flips, lambda f: F.struct(F.lit(i).alias("part"), part.bitwiseXOR(f).alias("value"), (f == 0).alias("home")))
        probes.append(prints.select("print", F.explode(keys).alias("probe")))
    probed = probes[0]
    for more in probes[1:]:
        probed = probed.unionByName(more)
    probed = stored(probed.select("print", "probe.part", "probe.value", "probe.home"), "probes")
    # Two alike fingerprints meet where one of them is at home: its own bits, none flipped.
    # Near copies share most flipped values as well, so meetings away from any home are left out.
    sizes = probed.groupBy("part", "value").agg(F.count("*").alias("n"), F.count_if("home").alias("homes"))
    sizes = sizes.where("n > 1 and homes > 0").drop("homes")
    sizes = stored(sizes, "probe-sizes")
    few = probed.join(sizes.where(F.col("n") <= PAIRED_ROWS), ["part", "value"], "left_semi")
    at_home = F.collect_list(F.when(F.col("home"), F.col("print")))
    groups = few.groupBy("part", "value").agg(at_home.alias("homes"), F.collect_list("print").alias("met"))
    alike = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= max_distance
    verified = groups.select(F.explode("homes").alias("a"), "met").select(
        "a", F.explode(F.filter("met", lambda y: (y < F.col("a")) & alike(F.col("a"), y))).alias("b")
    )
    many = probed.join(sizes.where(F.col("n") > PAIRED_ROWS), ["part", "value"], "left_semi").select("print").distinct()
    return verified.unionByName(_near(stored(many, "crowded"), max_distance // 2))


def _rooted(prints: DataFrame, max_distance: int) -> DataFrame:
    """``prints`` (one row per fingerprint) with the smallest fingerprint of each one's component as root."""
    found = components(links(prints.select("print"), max_distance))
    return prints.join(found.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))


def first_of_each(
    texts: DataFrame, text: str, key: str, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One whole row of ``texts`` for each component of near-duplicates: that with the smallest ``key``, nulls last.

    Keys only order the rows of a component, so they may be null or shared by different texts.
    """
    rows = stored(
        texts.select(
            F.struct(*[texts[c] for c in texts.columns]).alias("row"),
            fingerprint_column(texts[text], shingle_words).alias("print"),
            F.struct(texts[key].isNull().alias("unnamed"), texts[key].alias("key"), F.xxhash64(texts[text]).alias("text"),
                     F.monotonically_increasing_id().alias("place")).alias("order"),
        ),
        "rows",
    )
    prints = stored(rows.groupBy("print").agg(F.min("order").alias("first")), "distinct-prints")
    rooted = stored(_rooted(prints, max_distance).select("print", "root", "first"), "roots")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first")).select("root", F.col("first.place").alias("kept"))
    kept = rooted.select("print", "root").join(firsts, "root").select("print", "kept")
    # Few rows go, so their numbers travel to the rows and not the other way round.
    places = rows.select("print", F.col("order.place").alias("place"))
    dropped = stored(places.join(kept, "print").where("place <> kept").select("place"), "dropped")
    return rows.join(dropped, F.col("order.place") == F.col("place"), "left_anti").select("row.*")


def near_duplicates(
    texts: DataFrame, text: str, key: str, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``texts`` without their text column, plus fingerprint (16 hex digits) and component_id.

    component_id is the smallest ``key`` that a chain of linked fingerprints reaches; null keys
    count only where a component has no other.  Null and word-free texts have fingerprint zero and
    link like any other.  Repeated rows stay; input columns named as a result are replaced.
    """
    kept = F.struct(*[texts[c] for c in texts.columns if c not in (text, "fingerprint", "component_id")]).alias("row")
    marked = stored(texts.select(kept, texts[key].alias("key"), fingerprint_column(texts[text], shingle_words).alias("print")), "prints")
    prints = stored(marked.groupBy("print").agg(F.min("key").alias("least")), "distinct-prints")
    rooted = _rooted(prints, max_distance)
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = stored(rooted.join(named, "root").select("print", "component_id"), "components")
    return marked.join(labels, "print").select("row.*", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
