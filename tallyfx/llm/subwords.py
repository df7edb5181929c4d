"""Subword encoding with seeded merge-dropout, and its exact decoding.

Merges wait in an agenda, best first.  A hash of the seed, the text's key, the place in the
text and the merge's turn decides whether it is skipped, so one seed always gives the same
pieces, and each use of a word is cut on its own.  The hash gives the turns to skip, not one
yes or no a merge: most uses of a word skip none and take its known pieces.
Without dropout the pieces are those of the vocabulary's own merge order.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import count, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

DROPOUT = 0.1
CACHED_CHUNKS = 400_000
CACHED_CHARS = 64
SPACE = "▁"
# No piece has a space after another character, so merges never cross these chunks.
_CHUNKS = re.compile(" *[^ ]+| +")


class MergeCodec:
    """Encoder and decoder for a merge-type SentencePiece vocabulary with byte fallback."""

    def __init__(self, model_file: str | bytes, dropout: float = DROPOUT, seed: int = 0):
        import sentencepiece

        model = (
            sentencepiece.SentencePieceProcessor(model_proto=model_file)
            if isinstance(model_file, bytes)
            else sentencepiece.SentencePieceProcessor(model_file=model_file)
        )
        self.dropout, self.seed = dropout, seed
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.spelled: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.spelled.append(b"")
            else:
                piece = piece.replace(SPACE, " ")
                self.ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.spelled.append(piece.encode())
        self._log_kept = math.log1p(-dropout) if dropout < 1 else -math.inf
        self._cache: dict[str | tuple[str, int], tuple[bytes, int, int]] = {}

    def _places(self, key: int, n: int) -> np.ndarray:
        """Hashes of the first ``n`` places in the text ``key``."""
        start = xxhash.xxh64_intdigest(b"%d" % key, self.seed)
        x = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(start)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return x ^ x >> np.uint64(31)

    def _skips(self, place: int, first: int) -> Iterator[int]:
        """Turns to skip at a place: each turn on its own with probability ``dropout``."""
        turn = first
        for i in count(1):
            yield turn
            share = (xxhash.xxh64_intdigest(b"%d" % place, i) + 1) / 2**64
            turn += 1 + int(math.log(share) / self._log_kept)

    def _merge(self, chunk: str, skips: Iterator[int]) -> tuple[bytes, int, int]:
        """Ids of one chunk without the merges whose turns ``skips`` names, the number of turns, and how many were skipped."""
        parts, turns = self._merge_short(chunk, skips) if len(chunk) <= CACHED_CHARS else self._merge_long(chunk, skips)
        found: list[int] = []
        for part in parts:
            if part in self.ids:
                found.append(self.ids[part])
            else:
                found.extend([self.byte_ids[b] for b in part.encode("utf-8", "replace")])
        return array("i", found).tobytes(), turns, turns - len(chunk) + len(parts)

    def _merge_short(self, chunk: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """Pieces and number of turns; the agenda is a list with a rank for each pair of neighbours."""
        parts, rank, never = list(chunk), self.rank.get, math.inf
        agenda = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        turns, skip = 0, next(skips, -1)
        while agenda and (best := min(agenda)) < never:
            i = agenda.index(best)
            turns += 1
            if turns - 1 == skip:
                skip = next(skips, -1)
                agenda[i] = never
                continue
            joined = parts[i] + parts.pop(i + 1)
            parts[i] = joined
            del agenda[i]
            if i:
                agenda[i - 1] = rank(parts[i - 1] + joined, never)
            if i < len(agenda):
                agenda[i] = rank(joined + parts[i + 1], never)
        return parts, turns

    def _merge_long(self, chunk: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """The same with a heap as the agenda, whose work hardly grows faster than the chunk."""
        parts: list[str] = list(chunk)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank, agenda = self.rank, []
        for i in range(len(parts) - 1):
            joined = parts[i] + parts[i + 1]
            if joined in rank:
                agenda.append((rank[joined], i, joined))
        heapify(agenda)
        turns, skip = 0, next(skips, -1)
        while agenda:
            _, i, joined = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
                continue
            turns += 1
            if turns - 1 == skip:
                skip = next(skips, -1)
                continue
            parts[i], parts[j] = joined, ""
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts):
                    wider = parts[left] + parts[after[left]]
                    if wider in rank:
                        heappush(agenda, (rank[wider], left, wider))
        return [part for part in parts if part], turns

    def _remember(self, name: str | tuple[str, int], found: tuple[bytes, int, int]) -> None:
        if len(self._cache) >= CACHED_CHUNKS:
            self._cache.clear()
        self._cache[name] = found

    def _use(self, chunk: str, place: int, first: int) -> bytes:
        """Ids of one use of a chunk whose first turn to skip is ``first``; uses with one skip at most are remembered."""
        found = self._cache.get((chunk, first))
        if found is not None and next(islice(self._skips(place, first), 1, None)) >= found[1]:
            return found[0]
        found = self._merge(chunk, self._skips(place, first))
        if len(chunk) <= CACHED_CHARS and found[2] < 2:
            self._remember((chunk, first) if found[2] else chunk, found)
        return found[0]

    def _plain(self, chunk: str) -> bytes:
        """Ids of one chunk without dropout."""
        found = self._merge(chunk, iter(()))
        if len(chunk) <= CACHED_CHARS:
            self._remember(chunk, found)
        return found[0]

    def encode(self, text: str | None, key: int = 0) -> np.ndarray:
        """Piece ids of a whole text; ``key`` (such as the row's id) varies what dropout skips.  None and "" have none."""
        if not text:
            return np.zeros(0, np.int32)
        chunks, known, found = _CHUNKS.findall(" " + text), self._cache.get, []
        if not self.dropout:
            for chunk in chunks:
                whole = known(chunk)
                found.append(whole[0] if whole else self._plain(chunk))
            return np.frombuffer(b"".join(found), np.int32)
        places = self._places(key, len(chunks))
        share = ((places >> np.uint64(11)) + np.uint64(1)) / 2**53
        firsts = np.minimum(np.log(share) / self._log_kept, 2**62).astype(np.int64)
        for i, (chunk, first) in enumerate(zip(chunks, firsts.tolist())):
            whole = known(chunk)
            found.append(whole[0] if whole and first >= whole[1] else self._use(chunk, int(places[i]), first))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The exact text that ``encode`` was given, whatever it skipped."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8", "replace")


_codecs: dict[tuple[float, int, int], MergeCodec] = {}


def _codec(shared, dropout: float, seed: int) -> MergeCodec:
    """One codec per Python worker and setting, so that later batches find its cache filled."""
    place = (dropout, seed, hash(shared.value))
    if place not in _codecs:
        _codecs[place] = MergeCodec(shared.value, dropout, seed)
    return _codecs[place]


def _model_bytes(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def _row_key(text: Column, key: Column) -> Column:
    return F.coalesce(key.cast("long"), F.xxhash64(text), F.lit(0))


def encoded(text: Column, key: Column, model_file: str, spark, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """Piece ids (array of int) of each text; a null text has null ids, an empty one an empty array.

    ``key`` (long) varies the pieces between rows; where it is null, the text does.
    The model file is read where this is called.
    """
    shared = spark.sparkContext.broadcast(_model_bytes(model_file))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series, keys: pd.Series) -> pd.Series:
        codec = _codec(shared, dropout, seed)
        return pd.Series([None if t is None else codec.encode(t, int(k)) for t, k in zip(texts, keys)], dtype=object)

    return encode(text, _row_key(text, key))


def encoded_and_checked(text: Column, key: Column, model_file: str, spark, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """Struct of ``pieces`` as ``encoded`` gives them and ``lossless``, whether they decode to the same text; each text is encoded once."""
    shared = spark.sparkContext.broadcast(_model_bytes(model_file))

    @F.pandas_udf("pieces array<int>, lossless boolean")
    def encode(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        codec = _codec(shared, dropout, seed)
        pieces = [None if t is None else codec.encode(t, int(k)) for t, k in zip(texts, keys)]
        lossless = [p is None or codec.decode(p.tolist()) == t for p, t in zip(pieces, texts)]
        return pd.DataFrame({"pieces": pd.Series(pieces, dtype=object), "lossless": lossless})

    return encode(text, _row_key(text, key))


def decoded(ids: Column, model_file: str, spark) -> Column:
    """Text of each array of piece ids; null stays null."""
    shared = spark.sparkContext.broadcast(_model_bytes(model_file))

    @F.pandas_udf("string")
    def decode(batch: pd.Series) -> pd.Series:
        codec = _codec(shared, 0.0, 0)
        return pd.Series([None if x is None else codec.decode(x.tolist()) for x in batch], dtype=object)

    return decode(ids)
