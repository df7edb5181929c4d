"""Document probability from a lattice of whole words and subword pieces.

A text is a series of tokens: its words, then one end.  Every way to spell a word
counts: as a whole word met in training, or as any series of pieces of an existing
subword vocabulary.  The probabilities of all spellings add up, found by one forward
pass in log space.  The vocabulary's own scores start the piece weights; expected
counts over all training words then refit them.

Words are counted in Spark and stay there.  Only the pieces (as many as the
vocabulary has) and a bounded list of the commonest words travel to every task;
rarer words meet their probability in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tallyfx.llm.stored import stored

REFITS = 2
COMMON_WORDS = 100_000
COMMON_WORD_BYTES = 64
COUNTER_WORDS = 200_000
#: Longer words (in bytes) are followed arc by arc: they are few, and most places start few pieces.
LONG_WORD = 1000
CELLS_PER_BLOCK = 2_000_000
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    """Words of a text (runs without space and the controls 9 to 13), with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Polynomial hash of the first i bytes of each word, for every i."""
    found = np.zeros((words.shape[1] + 1, len(words)), np.uint64)
    for i in range(words.shape[1]):
        found[i + 1] = found[i] * _BASE + words[:, i] + np.uint64(1)
    return found


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(terms)
    top = stacked.max(axis=0)
    safe = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.exp(stacked - safe).sum(axis=0))


class Pieces:
    """Subword pieces with a log-probability each; a piece that begins with a space opens a word.

    Opening and inner pieces are two distributions of their own.  Each byte is an inner
    piece too and a lone space an opening one, so every word has a spelling.
    """

    def __init__(self, scores: dict[bytes, float]):
        every = {bytes([b]): min(scores.values(), default=0.0) for b in range(256) if b != 32} | {b" ": 0.0} | scores
        self.names = sorted(p for p in every if p and b" " not in p[1:])
        self.opens = np.array([p[:1] == b" " for p in self.names])
        # The vocabulary's scores are minus the rank of a piece; frequencies fall as one over the rank.
        self.log_p = self._normalised(1 / (3.0 + np.abs([every[p] for p in self.names])))
        self.log_stop = float(np.log(0.3))
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted({len(p) for p in self.names}):
            ids = np.array([i for i, p in enumerate(self.names) if len(p) == size])
            hashes = _prefix_hashes(np.array([list(self.names[i]) for i in ids], np.uint64))[-1]
            order = np.argsort(hashes)
            self.tables[size] = hashes[order], ids[order]

    def _normalised(self, weight: np.ndarray) -> np.ndarray:
        total = np.where(self.opens, weight[self.opens].sum(), weight[~self.opens].sum())
        return np.log(weight / total)

    def refit(self, counts: np.ndarray, words: float) -> None:
        """New weights from expected counts; a little of the old weights stays for unseen pieces."""
        inner = counts[~self.opens].sum()
        self.log_p = self._normalised(counts + 100 * np.exp(self.log_p))
        self.log_stop = float(np.log((words + 1) / (words + inner + 2)))

    def _arcs(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """By piece size, the piece (or -1) that starts at each place of each word."""
        prefix, arcs = _prefix_hashes(words), {}
        for size, (hashes, ids) in self.tables.items():
            if size <= words.shape[1]:
                power = np.uint64(pow(int(_BASE), size, 2**64))
                wanted = prefix[size:] - prefix[:-size] * power
                at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                arcs[size] = np.where(hashes[at] == wanted, ids[at], -1).astype(np.int32)
        return arcs

    def _forward(self, arcs: dict[int, np.ndarray], width: int, n: int) -> list[np.ndarray]:
        log_p = np.append(self.log_p, -np.inf)
        ways = [np.zeros(n)]
        for end in range(1, width + 1):
            ways.append(_log_sum([ways[end - size] + log_p[arc[end - size]] for size, arc in arcs.items() if size <= end]))
        return ways

    def _blocks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and bytes (after an opening space) of words of one length, a bounded number at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(words) else []:
            width = int(sizes[same[0]]) + 1
            step = max(1, CELLS_PER_BLOCK // (width * min(width, len(self.tables))))
            for i in range(0, len(same), step):
                part = same[i : i + step]
                yield part, np.frombuffer(b"".join(b" " + words[j] for j in part), np.uint8).reshape(len(part), width).astype(np.uint64)

    def log_likelihood(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability over all series of pieces that spell it."""
        found = np.zeros(len(words))
        for part, block in self._blocks(words):
            arcs, width = self._arcs(block), block.shape[1]
            if width > LONG_WORD:
                ways = [_sums_along(start, end, self.log_p[piece], width) for start, end, piece in _arcs_by_word(arcs, len(part))]
                ends = np.array([w[-1] for w in ways])
            else:
                ends = self._forward(arcs, width, len(part))[-1]
            found[part] = ends + self.log_stop
        return found

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is used in these words, over all spellings by their weight."""
        counts, log_p = np.zeros(len(self.names) + 1), np.append(self.log_p, -np.inf)
        for part, block in self._blocks(words):
            width, arcs = block.shape[1], self._arcs(block)
            if width > LONG_WORD:
                for start, end, piece in _arcs_by_word(arcs, len(part)):
                    p = self.log_p[piece]
                    ahead = _sums_along(start, end, p, width)
                    behind = _sums_along(width - end, width - start, p, width)
                    counts += np.bincount(piece, np.exp(ahead[start] + p + behind[width - end] - ahead[-1]), len(counts))
                continue
            ahead = self._forward(arcs, width, len(part))
            behind, used, weights = [np.zeros(len(part))], [], []
            for start in range(width - 1, -1, -1):
                fitting = [(size, arc[start]) for size, arc in arcs.items() if start + size <= width]
                terms = [behind[-size] + log_p[piece] for size, piece in fitting]
                behind.append(_log_sum(terms))
                used.extend(piece for _, piece in fitting)
                weights.extend(np.exp(term + ahead[start] - ahead[-1]) for term in terms)
            counts += np.bincount(np.concatenate(used) % len(counts), np.concatenate(weights), len(counts))
        return counts[:-1]


def _arcs_by_word(arcs: dict[int, np.ndarray], n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end and piece of the arcs that each of ``n`` words really has."""
    for word in range(n):
        found = [(np.flatnonzero(arc[:, word] >= 0), size, arc[:, word]) for size, arc in arcs.items()]
        yield (
            np.concatenate([start for start, _, _ in found]),
            np.concatenate([start + size for start, size, _ in found]),
            np.concatenate([arc[start] for start, _, arc in found]),
        )


def _sums_along(start: np.ndarray, end: np.ndarray, log_p: np.ndarray, width: int) -> np.ndarray:
    """For each place, the log of the total probability of all ways to it from place 0."""
    order, ways = np.argsort(end, kind="stable"), [0.0] + [-math.inf] * width
    for a, b, p in zip(start[order].tolist(), end[order].tolist(), log_p[order].tolist()):
        new, old = ways[a] + p, ways[b]
        if new > old:
            new, old = old, new
        ways[b] = old + math.log1p(math.exp(new - old)) if old > -math.inf else old
    return np.array(ways)


def vocabulary_pieces(model_file: str) -> Pieces:
    """Pieces and scores of an existing SentencePiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    return Pieces({model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in ids})


@dataclass(frozen=True)
class Totals:
    """Training tokens and distinct tokens (ends included), training texts, and the discount per word."""

    tokens: int
    kinds: int
    texts: int
    discount: float

    def base(self, count: np.ndarray) -> np.ndarray:
        """Add-one estimate of a token's log10 probability."""
        return np.log10((count + 1) / (self.tokens + self.kinds + 1))

    def score(self, count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log10 probability of words: as a whole word, plus what the discount leaves to all spellings by pieces."""
        left = self.discount * self.kinds / self.tokens if self.tokens else 0.5
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(count - self.discount, 0) / max(self.tokens, 1))
        return np.logaddexp(whole, np.log(left) + spelled) / np.log(10)

    def end(self) -> float:
        return float(np.log10((self.texts - self.discount) / self.tokens)) if self.texts else float(np.log10(0.5))


def count_words(texts: DataFrame, text: str, training: Column) -> DataFrame:
    """Each distinct word of all texts with ``n`` uses and ``count`` uses in training texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def rows() -> Iterator[pd.DataFrame]:
            for learns, words in found.items():
                n = np.fromiter(words.values(), np.int64, len(words))
                yield pd.DataFrame({"word": list(words), "n": n, "count": n * learns})
                words.clear()

        for batch in batches:
            for value, learns in zip(batch["text"], batch["training"]):
                found[bool(learns)].update(tokens(value))
                if sum(map(len, found.values())) > COUNTER_WORDS:
                    yield from rows()
        yield from rows()

    rows = texts.select(F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    parts = rows.mapInPandas(counted, "word binary, n long, count long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("count").alias("count"))


def _refit(pieces: Pieces, learnt: DataFrame) -> None:
    """One round of expectation and maximisation over all distinct training words."""
    shared = learnt.sparkSession.sparkContext.broadcast(pieces)

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, words = np.zeros(len(shared.value.names)), 0
        for batch in batches:
            counts += shared.value.expected_counts(list(map(bytes, batch["word"])))
            words += len(batch)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"piece": np.append(used, -1), "n": np.append(counts[used], float(words))})

    found = learnt.select("word").mapInPandas(expected, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    by_piece = dict(zip(found["piece"], found["n"]))
    words = by_piece.pop(-1, 0.0)
    if words:
        pieces.refit(np.array([by_piece.get(i, 0.0) for i in range(len(pieces.names))]), words)


def text_likelihood(texts: DataFrame, text: str, training: Column, pieces: Pieces) -> DataFrame:
    """``texts`` without their text column, plus n_tokens, n_known, train_tokens, base_score and score.

    Learns from the rows where ``training`` is true and scores every row, repeated rows too.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of single
    words with add-one smoothing.  A null or empty text is one end token.
    Other columns are carried along; those named as a result are replaced.
    """
    spark = texts.sparkSession
    words = stored(count_words(texts, text, training), "words")
    learnt = words.where(F.col("count") > 0)
    sums = learnt.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    ).first()
    n_texts = texts.where(training).count()
    discount = min(0.95, max(0.05, sums[2] / max(1, sums[2] + 2 * sums[3])))
    totals = Totals(sums[0] + n_texts, sums[1] + (n_texts > 0), n_texts, discount)
    for _ in range(REFITS):
        _refit(pieces, learnt)
    shared = spark.sparkContext.broadcast(pieces)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count = batch["count"].to_numpy()
            score = totals.score(count, shared.value.log_likelihood(list(map(bytes, batch["word"]))))
            yield batch.assign(base=totals.base(count), score=score, known=(count > 0).astype(np.int64))

    schema = "word binary, n long, count long, base double, score double, known long"
    weights = stored(words.mapInPandas(weighed, schema), "word-scores")
    short = weights.where(F.length("word") <= COMMON_WORD_BYTES)
    common = short.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "base", "score", "known").toPandas()
    listed = spark.sparkContext.broadcast(
        dict(zip(map(bytes, common["word"]), zip(common["base"].tolist(), common["score"].tolist(), common["known"].tolist())))
    )

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rare array<binary>")
    def summed(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for value in batch:
            found, known, base, score, rare = tokens(value), 0, 0.0, 0.0, []
            for word, n in Counter(found).items():
                entry = listed.value.get(word)
                if entry is None:
                    rare.extend([word] * n)
                else:
                    base, score, known = base + n * entry[0], score + n * entry[1], known + n * entry[2]
            rows.append((len(found) + 1, known, base, score, rare))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])

    kept = F.struct(*[texts[c] for c in texts.columns if c != text and c not in RESULTS]).alias("row")
    parts = stored(texts.select(kept, F.monotonically_increasing_id().alias("place"), summed(text).alias("sums")), "text-sums")
    rest = (
        parts.select("place", F.explode("sums.rare").alias("word"))
        .join(weights.select("word", "base", "score", "known"), "word")
        .groupBy("place")
        .agg(F.sum("base").alias("rare_base"), F.sum("score").alias("rare_score"), F.sum("known").alias("rare_known"))
    )
    ended, base_end = int(n_texts > 0), float(totals.base(np.array([n_texts]))[0])

    def total(name: str, end: float) -> Column:
        return F.col(f"sums.{name}") + F.coalesce(F.col(f"rare_{name.removeprefix('n_')}"), F.lit(0)) + F.lit(end)

    return parts.join(rest, "place", "left").select(
        "row.*",
        "sums.n_tokens",
        total("n_known", ended).cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        total("base", base_end).alias("base_score"),
        total("score", totals.end()).alias("score"),
    )
