"""Vector codes, the Merkle manifest and source mixing against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyfx.llm import merkle, mixing, vector_codes


def codes_by_hand(rows):
    """Exact k-means of each quarter over all rows (vec_id, vector, label), measuring every entry for every part."""
    kept = sorted((i, [int(np.floor(1024 * np.float32(x).astype(float))) for x in v], label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, -1)
    books = [parts[:256, p].copy() for p in range(4)]

    def assign():
        distance = [((parts[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(4)]
        return [d.argmin(axis=1) for d in distance], sum(d.min(axis=1) for d in distance)

    for _ in range(4):
        nearest, _ = assign()
        for p in range(4):
            for e in set(nearest[p]):
                books[p][e] = parts[nearest[p] == e, p].sum(axis=0) // (nearest[p] == e).sum()
    nearest, error = assign()
    totals = defaultdict(int)
    for (_, _, label), e in zip(kept, error):
        totals[label] += int(e)
    text = ",".join(str(int(x)) for book in books for x in np.ravel(book))
    sha = hashlib.sha256(text.encode()).hexdigest()
    return [(i, "".join(f"{int(n[r]):02x}" for n in nearest), int(error[r]), totals[label], sha) for r, (i, _, label) in enumerate(kept)]


def test_vectors_of_other_lengths_have_no_code_and_codes_decode_within_their_error(spark):
    rows = [(1, [1.5, 2.0, -3.25, 0.5, 7.0]), (2, [1.0, 2.0, 3.0, 4.0, 5.0]), (3, [1.0]), (4, [])]
    points = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("point", vector_codes.whole_numbers(F.col("v")))
    books = vector_codes.trained(points, [F.col("vec_id")])
    found = {r["vec_id"]: r for r in vector_codes.encoded(points, books).collect()}
    assert found[3]["code"] is found[4]["error"] is None
    for i, vector in rows[:2]:
        assert found[i]["error"] == 0 and vector_codes.decoded(found[i]["code"], books) == vector


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def manifest_by_hand(rows):
    """The whole tree in memory: (doc_id, leaf, subroot, root, proof, folded root, verified) of each row."""
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda doc_id, text, lang, source, n: sha(*map(framed, (doc_id, source, lang, n, text)))
    capitals = re.compile("[A-Z]")

    def climb(nodes):
        """Root of ``nodes``, and for each of them its steps up: (place in its run, run)."""
        steps, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
            for s, place in zip(steps, at):
                s.append((place % 8, runs[place // 8]))
            at, nodes = [place // 8 for place in at], [sha(*run) for run in runs]
        return nodes[0], steps

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((leaf(*row), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([x[0] for x in sorted(groups[g], key=lambda x: (x[1][0] is not None, x[1][0] or 0, x[0]))]) for g in order}
    root, tops = climb([trees[g][0] for g in order])
    out = []
    for g, top in zip(order, tops):
        for (digest, row), steps in zip(sorted(groups[g], key=lambda x: (x[1][0] is not None, x[1][0] or 0, x[0])), trees[g][1]):
            folded, proof = digest, ""
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None:
                folded = leaf(row[0], capitals.sub(lambda m: m[0].lower(), row[1]), *row[2:])
            for place, run in steps + top:
                proof += "".join(run[:place] + run[place + 1 :])
                folded = sha(*run[:place], folded, *run[place + 1 :])
            out.append((row[0], digest, trees[g][0], root, sha(proof), folded, folded == root))
    return out


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_targets_share_what_small_sources_cannot_give(spark):
    sources = spark.createDataFrame([("a", 5, 10), ("b", 2, 1000), ("c", 1, 990), ("d", 5, 0)], "source string, weight int, source_size long")
    found = {r["source"]: r["target"] for r in mixing.targets(sources, 2000).collect()}
    assert found == {"a": 30.0, "b": pytest.approx(1970 * 2 / 3), "c": pytest.approx(1970 / 3), "d": 0.0}


def test_the_mix_order_keeps_sources_in_step(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(400)], "doc_id long, source string")
    mix = mixing.mixed(docs, ["doc_id"], "source", F.lit(10), F.xxhash64("doc_id"), [3, 1])
    order = [r["source"] for r in mix.select("source", F.explode("turns").alias("turn")).orderBy("turn").collect()]
    assert len(order) == 400
    assert all(abs(order[:n].count("a") - 0.75 * n) <= 2 for n in range(0, 400, 20))
