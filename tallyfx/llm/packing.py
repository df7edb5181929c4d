"""Length buckets that waste the least padding, and token-budget batches inside them.

The lengths of all sequences make one histogram with at most ``max_tokens``
entries, however large the corpus.  Dynamic programming over it finds the
boundaries with the fewest padding tokens; Spark then numbers the sequences of
each bucket in parallel and cuts them into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyfx.llm.stored import stored

MAX_TOKENS = 2048
BUCKETS = 12
BATCH_TOKENS = 65536
ROWS_PER_SHARD = 50_000


def best_boundaries(counts: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding, ascending.

    ``counts`` maps a length to its number of sequences.  Every sequence is padded to
    the upper length of its bucket; the last one is the longest length.
    """
    lengths = np.array(sorted(counts), np.int64)
    if not len(lengths):
        return []
    n = np.concatenate([[0], np.cumsum([counts[int(x)] for x in lengths])]).astype(float)
    # cost[j]: padded tokens of the first j lengths; the true tokens are the same for all choices.
    cost, cuts = np.full(len(lengths) + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, len(lengths))):
        padded = np.full(len(lengths) + 1, np.inf)
        cut = np.zeros(len(lengths) + 1, np.int64)
        padded[0] = 0
        for j in range(1, len(lengths) + 1):
            ways = cost[:j] + (n[j] - n[:j]) * lengths[j - 1]
            cut[j] = ways.argmin()
            padded[j] = ways[cut[j]]
        cost = padded
        cuts.append(cut)
    ends, j = [], len(lengths)
    for cut in reversed(cuts):
        if j:
            ends.append(int(lengths[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def sequences(length: Column, max_tokens: int = MAX_TOKENS, content: Column | None = None) -> Column:
    """Array of (part, start, n_tokens) that cuts a text of ``length`` tokens into parts of ``max_tokens`` at most.

    A null or zero length gives no part.  ``content`` (binary, one byte a token) is cut along, as a fourth field.
    """
    parts = F.when(length > 0, F.sequence(F.lit(0), F.ceil(length / max_tokens).cast("int") - 1)).otherwise(F.array().cast("array<int>"))

    def cut(whole: Column | None) -> Column:
        slices = [] if whole is None else [lambda p: F.substring(whole, p * max_tokens + 1, F.lit(max_tokens)).alias("content")]
        return F.transform(
            parts,
            lambda p: F.struct(
                p.alias("part"),
                (p.cast("long") * max_tokens).alias("start"),
                F.least(F.lit(max_tokens), length - p.cast("long") * max_tokens).cast("int").alias("n_tokens"),
                *[s(p) for s in slices],
            ),
        )

    # Bound by a lambda, so that the content is worked out once and not for every part.
    return cut(None) if content is None else F.flatten(F.transform(F.array(content), cut))


def pack(
    texts: DataFrame,
    length: Column,
    keep: Sequence[str],
    max_tokens: int = MAX_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    content: Column | None = None,
) -> DataFrame:
    """One row per sequence: the ``keep`` columns, part, start, n_tokens, bucket (its padded length) and batch.

    With ``content``, the texts as binary with one byte a token, each row ends with its own bytes.

    A text longer than ``max_tokens`` becomes several sequences, so every token is packed
    exactly once; a text without tokens has none.  A batch holds sequences of one bucket,
    ``batch_tokens // bucket`` of them (one at least); only a bucket's last batch may hold fewer.
    Repeated rows are packed as often as they occur.
    """
    parts = texts.select(*keep, F.explode(sequences(length, max_tokens, content)).alias("_sequence"))
    parts = stored(parts.select(*keep, "_sequence.*"), "sequences")
    counts = {r["n_tokens"]: r["n"] for r in parts.groupBy("n_tokens").agg(F.count("*").alias("n")).collect()}
    ends = best_boundaries(counts, buckets)
    # A bucket is numbered in shards, so that even one with most of the rows is many tasks' work.
    shards = max(1, sum(counts.values()) // ROWS_PER_SHARD)
    bucket = F.element_at(F.filter(F.lit(ends).cast("array<int>"), lambda e: e >= F.col("n_tokens")), 1) if ends else F.lit(0)
    placed = parts.withColumn("bucket", bucket).withColumn("_shard", F.pmod(F.xxhash64(*keep, "part"), F.lit(shards)))
    sizes = placed.groupBy("bucket", "_shard").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("bucket").orderBy("_shard")) - F.col("_n")
    before = sizes.select("bucket", "_shard", earlier.alias("_before"))
    order = Window.partitionBy("bucket", "_shard").orderBy(*keep, "part")
    numbered = placed.withColumn("_place", F.row_number().over(order)).join(before, ["bucket", "_shard"])
    per_batch = F.greatest(F.lit(1), F.floor(F.try_divide(F.lit(batch_tokens), F.col("bucket"))))
    batch = F.floor((F.col("_before") + F.col("_place") - 1) / per_batch)
    own = [] if content is None else ["content"]
    return numbered.select(*keep, "part", "start", "n_tokens", "bucket", batch.alias("batch"), *own)
