"""Product codes of vectors, found over a grid whose cells remember which entries can win.

A vector is cut into parts and each part becomes the number of the nearest entry in that
part's codebook.  Parts are integer points, so equal input gives equal codes anywhere.
The points fall into cells of a coarse grid.  For each new cell, the least and greatest
distance from its box to every entry tell which entries no other one beats all over the
box; only those are kept for the cell, and only those are measured for its points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

PARTS = 4
ENTRIES = 256
ROUNDS = 4
UNITS = 1024
CELL_SIDE = 32
CELLS_KEPT = 50_000
POINTS_AT_ONCE = 1024
#: Squared distances of larger components could leave 64 bits.
LARGEST = 2**28


class GridCells:
    """Nearest entries of one codebook, with the possible entries of the grid cells met so far."""

    def __init__(self, book: np.ndarray):
        self.book, self.known = book, {}

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell and entry, whether the entry can be the nearest of some point in the cell's box."""
        low, high = cells * CELL_SIDE, cells * CELL_SIDE + CELL_SIDE - 1
        least = np.zeros((len(cells), len(self.book)), np.int64)
        greatest = np.zeros_like(least)
        for axis in range(cells.shape[1]):
            below = low[:, axis, None] - self.book[:, axis]
            above = self.book[:, axis] - high[:, axis, None]
            least += np.maximum(np.maximum(below, above), 0) ** 2
            greatest += np.maximum(np.abs(below), np.abs(above)) ** 2
        return least <= greatest.min(axis=1, keepdims=True)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry (the lower of equals) and the squared distance to it."""
        cells, place = np.unique(np.floor_divide(points, CELL_SIDE), axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        if len(self.known) + len(keys) > CELLS_KEPT:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            self.known.update(zip([keys[i] for i in new], np.packbits(self._possible(cells[new]), axis=1)))
        possible = np.unpackbits(np.stack([self.known[key] for key in keys]), axis=1, count=len(self.book))
        point, entry = np.nonzero(possible[place.ravel()])
        distance = ((points[point] - self.book[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(point, np.arange(len(points))))
        hits = np.flatnonzero(distance == least[point])
        return entry[hits[np.unique(point[hits], return_index=True)[1]]], least


@dataclass(frozen=True)
class Codebooks:
    """Entries of each part (part, entry, place) for vectors of one length; zeros fill up a length that can't be cut evenly."""

    entries: np.ndarray
    length: int

    def cells(self) -> list[GridCells]:
        return [GridCells(book) for book in self.entries]

    def cut(self, vectors: Sequence) -> np.ndarray:
        """Vectors as points (row, part, place)."""
        parts, _, width = self.entries.shape
        points = np.array(list(vectors), np.int64).reshape(len(vectors), self.length)
        return np.pad(points, ((0, 0), (0, parts * width - self.length))).reshape(len(vectors), parts, width)

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vector: Column) -> Column:
    """Components as integers in units of 1/1024, rounded down; null for a vector that is null or has one null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    limit = lambda x: F.when(F.abs(x) < LARGEST / UNITS, F.floor(x.cast("double") * UNITS)).otherwise(
        F.raise_error(F.lit(f"a component is not below {LARGEST // UNITS}"))
    )
    return F.when(~F.exists(vector, bad), F.transform(vector, limit))


def trained(points: DataFrame, order: Sequence[Column], rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for the column ``point``; None for an empty table.

    They start as the parts of the ``ENTRIES`` first points by ``order``.  In each round every
    entry moves to the mean, rounded down, of the parts that it is nearest to; one without parts
    stays.  Only sums per entry leave a task, and only codebooks reach the driver.  Points of
    another length than the first take no part.
    """
    first = points.orderBy(*order).select(F.size("point")).first()
    if first is None:
        return None
    points = points.where(F.size("point") == first[0])
    start = [r[0] for r in points.orderBy(*order).limit(ENTRIES).select("point").collect()]
    width = max(1, -(-first[0] // PARTS))
    books = Codebooks(np.zeros((PARTS, len(start), width), np.int64), first[0])
    books = Codebooks(books.cut(start).transpose(1, 0, 2), first[0])
    totals = [F.sum(F.col("total")[i]) for i in range(width)]
    for _ in range(rounds):
        sums = points.select("point").mapInPandas(partial(_sums, books), "part int, entry int, n long, total array<long>")
        entries = books.entries.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
            entries[part, entry] = np.floor_divide(total, n)
        books = Codebooks(entries, first[0])
    return books


def _sums(books: Codebooks, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and sum of the parts that are nearest to each entry, over all batches of a task."""
    cells, total = books.cells(), np.zeros_like(books.entries)
    count = np.zeros(total.shape[:2], np.int64)
    for batch in batches:
        for start in range(0, len(batch), POINTS_AT_ONCE):
            points = books.cut(batch["point"].iloc[start : start + POINTS_AT_ONCE])
            for part, grid in enumerate(cells):
                entry, _ = grid.nearest(points[:, part])
                np.add.at(total[part], entry, points[:, part])
                count[part] += np.bincount(entry, minlength=count.shape[1])
    part, entry = np.nonzero(count)
    if len(part):
        yield pd.DataFrame({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})


def encoded(points: DataFrame, books: Codebooks) -> DataFrame:
    """``points`` with ``code``, two hex digits for each part's entry, and ``error``, the squared distance to what it stands for.

    The column ``point`` goes.  Code and error are null for a point of another length than the codebooks'.
    """

    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cells = books.cells()
        for batch in batches:
            code, error = np.full(len(batch), None), np.full(len(batch), None)
            fits = np.flatnonzero(batch.map(len) == books.length)
            for start in range(0, len(fits), POINTS_AT_ONCE):
                rows = fits[start : start + POINTS_AT_ONCE]
                points = books.cut(batch.iloc[rows])
                found = [grid.nearest(points[:, part]) for part, grid in enumerate(cells)]
                code[rows] = [bytes(entries).hex() for entries in np.stack([f[0] for f in found], axis=1).astype(np.uint8)]
                error[rows] = sum(f[1] for f in found)
            yield pd.DataFrame({"code": code, "error": pd.array(error, "Int64")})

    found = F.pandas_udf(codes, "code string, error long")(F.col("point"))
    return points.withColumn("_found", found).select(*[c for c in points.columns if c != "point"], "_found.*")


def decoded(code: str, books: Codebooks) -> list[float]:
    """The vector that a code stands for."""
    parts = [book[entry] for book, entry in zip(books.entries, bytes.fromhex(code))]
    return (np.concatenate(parts)[: books.length] / UNITS).tolist()
