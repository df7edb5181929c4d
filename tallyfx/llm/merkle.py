"""Merkle manifest of a dataset: one root digest, and for each row the siblings that prove it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of the
top tree.  The trees are stored as records from a digest to the digests of its children.
Proofs are found by descent from the root: at each record the digit of the leaf's place
picks the child to follow, and the other children join the path.  Leaves that share a
way down share the requests on it, so a level costs an eighth of the level below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tallyfx.llm.ordered import in_ranges, running_total
from tallyfx.llm.stored import stored

FAN_OUT = 8
_DIGEST = 64
_PATH = "array<struct<digit: int, siblings: string>>"


def digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of texts one after the other."""
    return F.sha2(F.concat(*values), 256)


def framed(value: Column) -> Column:
    """A value as text with its UTF-8 length in front, so that joined values stay apart; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


@dataclass
class Trees:
    """Leaves (tree, place from 0, digest and more), records by level from the leaves up, and roots (tree, depth, digest)."""

    leaves: DataFrame
    records: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame, order: list[Column]) -> Trees:
    """Trees over ``leaves`` (tree: text, digest, and more columns), each tree's leaves sorted by ``order``.

    Every run of ``FAN_OUT`` nodes becomes the digest of its joined digests, until one node
    is left; the last run of a level may hold fewer nodes, even one.
    """
    placed = running_total(in_ranges(leaves, [F.col("tree"), *order]), ["tree"], order, F.lit(1), "place")
    # A tree of n leaves has one level more for each power of the fan-out below n.
    depth = sum(((F.col("n") > FAN_OUT**k).cast("int") for k in range(21)), F.lit(0))
    sizes = placed.groupBy("tree").agg(F.count("*").alias("n")).select("tree", depth.alias("depth"))
    placed = stored(placed.withColumn("place", F.col("place") - 1).drop("_range").join(sizes, "tree"), "leaves")
    nodes, records, roots = placed.select("tree", "depth", "place", "digest"), [], []
    for level in range((placed.agg(F.max("depth")).first()[0] or 0) + 1):
        if level:
            run = F.sort_array(F.collect_list(F.struct("place", "digest")))
            parents = nodes.where(F.col("depth") >= level).groupBy("tree", "depth", F.floor(F.col("place") / FAN_OUT).alias("place"))
            children = parents.agg(run.alias("run")).select("tree", "depth", "place", F.col("run.digest").alias("children"))
            nodes = stored(children.withColumn("digest", digest(F.array_join("children", ""))), "records")
            records.append(nodes.groupBy("digest").agg(F.any_value("children").alias("children")))
        roots.append(nodes.where(F.col("depth") == level).select("tree", "depth", "digest"))
    tops = roots[0]
    for more in roots[1:]:
        tops = tops.unionByName(more)
    return Trees(placed, records, stored(tops, "roots"))


def _step(children: Column, digit: Column) -> Column:
    """Path segment at a record: the digit followed, and the other children from left to right."""
    others = F.array_join(F.filter(children, lambda _, i: i != digit), "")
    return F.struct(digit.cast("int").alias("digit"), others.alias("siblings"))


def paths(trees: Trees, roots: DataFrame) -> DataFrame:
    """``trees.leaves`` with the column path: the segments from the top down to each leaf.

    ``roots`` are the trees' roots with the path that leads to each of them.
    """
    requests = None
    for level in range(len(trees.records), 0, -1):
        fresh = roots.where(F.col("depth") == level).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
        requests = fresh if requests is None else requests.unionByName(fresh)
        found = requests.join(trees.records[level - 1], "digest").select("tree", "place", "path", "children")
        if level > 1:
            chosen = found.select("tree", "place", "path", "children", F.posexplode("children").alias("digit", "digest"))
            path = F.concat("path", F.array(_step(F.col("children"), F.col("digit"))))
            requests = chosen.select("tree", (F.col("place") * FAN_OUT + F.col("digit")).alias("place"), "digest", path.alias("path"))
    alone = roots.where("depth = 0").select("tree", F.lit(0).cast("long").alias("place"), "path", F.lit(None).cast("array<string>").alias("children"))
    found = alone if requests is None else alone.unionByName(found)
    parents = found.select("tree", F.col("place").alias("_parent"), "path", "children")
    leaves = trees.leaves.withColumn("_parent", F.floor(F.col("place") / FAN_OUT))
    last = F.when(F.col("children").isNull(), F.array().cast(_PATH)).otherwise(F.array(_step(F.col("children"), F.col("place") % FAN_OUT)))
    return leaves.join(parents, ["tree", "_parent"]).withColumn("path", F.concat("path", last)).drop("_parent", "children")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""

    def up(node: Column, step: Column) -> Column:
        left = step["digit"] * _DIGEST
        return digest(F.substring(step["siblings"], F.lit(1), left), node, F.substring(step["siblings"], left + 1, F.lit(FAN_OUT * _DIGEST)))

    return F.aggregate(F.reverse(path), leaf, up)


def siblings(path: Column) -> Column:
    """All sibling digests of a path in one text, from the leaf up."""
    return F.array_join(F.transform(F.reverse(path), lambda step: step["siblings"]), "")


def manifest(rows: DataFrame, group: Column, order: str, leaf: Column, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, leaf, subroot, root and path of every row.

    Each group has a tree of its rows sorted by ``order`` (null first, equal ones by digest), whose
    root is ``subroot``; a null group is a group.  The subroots, sorted by group in UTF-8 byte order
    (null first), are the leaves of the top tree.  ``path`` leads from the root down to the row.
    Repeated rows are leaves of their own; an empty table has no rows here.
    """
    # Names start with "=", so that null becomes the smallest text.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = stored(rows.select(F.struct(*keep).alias("_row"), F.col(order).alias("_order"), tree.alias("tree"), leaf.alias("digest")), "digests")
    groups = grow(leaves, [F.col("_order").asc_nulls_first(), F.col("digest")])
    top = grow(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest", F.col("depth").alias("height")), [F.col("of")])
    root = top.roots.withColumn("path", F.array().cast(_PATH))
    ways = stored(paths(top, root).select(F.col("of").alias("tree"), F.col("height").alias("depth"), "digest", "path"), "subroots")
    proven = paths(groups, ways).join(ways.select("tree", F.col("digest").alias("subroot")), "tree")
    found = root.first()
    return proven.select("_row.*", F.col("digest").alias("leaf"), "subroot", F.lit(found and found["digest"]).alias("root"), "path")
