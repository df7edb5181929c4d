"""Toxicity scores from two Kneser-Ney language models, one per class.

One model is learnt from toxic texts and one from ordinary texts.  A pair of words
backs off to the pair's count in both classes and its second word's in each, a word seen
too rarely to the words that share its first letters, and from there to counts that both
models share, so an expression that neither
class knows well moves no score.  The two likelihoods are compared over windows of equal
length, because one insult among thousands of words would vanish in the whole text.  A
text's evidence is the mean of its windows' likelihood ratios: more windows give chance
more places to find something, and the mean takes just that away.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyfx.llm.stored import stored

WINDOW_WORDS = 3
DISCOUNT = 0.75
STEM_BYTES = 4
SHRINKAGE = 1e-3
MINIMA = 16

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; a null text has none."""
    return (text or "").lower().encode("utf-8", "replace").translate(_TO_SPACE).split()


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) of words, stems and word pairs, and the curve to a score.

    ``ids`` numbers the words that pairs are made of, from 1; ``pairs`` holds their sorted codes.
    """

    by_word: dict[bytes, float]
    by_stem: dict[bytes, float]
    ids: dict[bytes, int]
    pairs: np.ndarray
    by_pair: np.ndarray
    slope: float
    offset: float

    def _word_ratio(self, word: bytes) -> float:
        found = self.by_word.get(word)
        return self.by_stem.get(word[:STEM_BYTES], 0.0) if found is None else found

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the log of the mean likelihood ratio over its windows of WINDOW_WORDS words.

        A shorter text is one window; a text without words has 0.
        """
        if not texts:
            return np.zeros(0)
        # Neutral words before each text fill up its first window and part it from the text before.
        tokens = [[b""] * WINDOW_WORDS + words(t) for t in texts]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        kinds: dict[bytes, int] = {}
        place = np.fromiter((kinds.setdefault(w, len(kinds)) for w in chain.from_iterable(tokens)), np.int64, int(lengths.sum()))
        ratio = np.fromiter(map(self._word_ratio, kinds), float, len(kinds))[place]
        if len(self.pairs):
            code = _pair_codes(np.fromiter((self.ids.get(w, 0) for w in kinds), np.int64, len(kinds))[place])
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            ratio[1:] = np.where(self.pairs[at] == code, self.by_pair[at], ratio[1:])
        ends = np.cumsum(lengths)
        ratio -= np.repeat(self._language_ratios(ratio, place != 0, lengths), lengths)
        ratio[place == 0] = 0.0
        order = np.argsort(place, kind="stable")
        again = (place[order[1:]] == place[order[:-1]]) & (np.diff(order) < WINDOW_WORDS)
        ratio[order[1:][again]] = 0.0  # a word repeated at once is no new evidence
        total = np.concatenate([[0.0], np.cumsum(ratio)])
        first = np.minimum(ends - lengths + 2 * WINDOW_WORDS, ends)  # where the first full window ends, or the text
        counts = ends - first + 1
        starts = np.cumsum(counts) - counts
        end = np.arange(counts.sum()) + np.repeat(first - starts, counts)
        windows = total[end] - total[end - WINDOW_WORDS]
        most = np.maximum.reduceat(windows, starts)
        return most + np.log(np.add.reduceat(np.exp(windows - np.repeat(most, counts)), starts) / counts)

    @staticmethod
    def _language_ratios(ratio: np.ndarray, is_word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Median ratio of each text's words where it is below 0: its language or topic is rarer among toxic texts."""
        order = np.lexsort((ratio, ~is_word, np.repeat(np.arange(len(lengths)), lengths)))
        found = lengths - WINDOW_WORDS
        middle = ratio[order[np.cumsum(lengths) - lengths + found // 2]]
        return np.where(found > 0, np.minimum(middle, 0.0), 0.0)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -30, 30)))


def _pair_codes(ids: np.ndarray) -> np.ndarray:
    """One number for each pair of neighbours."""
    return ids[:-1] << 32 | ids[1:]


def _distinct_texts(texts: list[str | None]) -> list[int]:
    """Positions of texts that do not largely repeat an earlier one: most minima of their hashed word pairs differ."""
    factors = np.random.default_rng(0).integers(0, 2**63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
    seen, kept = np.zeros((len(texts), MINIMA), np.uint64), []
    for i, text in enumerate(texts):
        w = words(text)
        pairs = {b" ".join(p) for p in zip(w, w[1:])} or {b"".join(w)}
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pairs), np.uint64, len(pairs))
        marks = np.array([(hashes * f).min() for f in factors])
        if not (2 * (seen[: len(kept)] == marks).sum(axis=1) > MINIMA).any():
            seen[len(kept)] = marks
            kept.append(i)
    return kept


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Absolute discounting: what is taken from the counts is dealt out as ``lower`` says."""
    total = counts.sum()
    return (np.maximum(counts - DISCOUNT, 0) + np.minimum(counts, DISCOUNT).sum() * lower) / total if total else lower


def _ratios(texts: list[str | None], toxic: np.ndarray) -> tuple[dict[bytes, float], dict[bytes, float], dict[bytes, int], np.ndarray, np.ndarray]:
    """Log-likelihood ratios of words, stems and pairs; counts are of the texts that hold a word or pair.

    As Kneser-Ney has it, the lower model counts kinds and not uses: a stem's
    count is how many different words of the class begin with it.
    """
    ids: dict[bytes, int] = {b"": 0}
    tokens = [np.array([ids.setdefault(w, len(ids)) for w in words(t)], np.int64) for t in texts]
    by_class = lambda kinds: [np.concatenate([np.unique(kinds(x)) for x, y in zip(tokens, toxic) if y == c]) for c in (0, 1)]
    counts = np.stack([np.bincount(x, minlength=len(ids)) for x in by_class(lambda x: x)]).astype(float)
    stems: dict[bytes, int] = {}
    stem = np.fromiter((stems.setdefault(w[:STEM_BYTES], len(stems)) for w in ids), np.int64, len(ids))
    kinds = np.bincount(stem, minlength=len(stems)).astype(float)
    stem_p = [_smoothed(np.bincount(stem, n > 0, len(stems)), kinds / kinds.sum()) for n in counts]
    word_p = [_smoothed(n, p[stem] / kinds[stem]) for n, p in zip(counts, stem_p)]
    known = counts.sum(axis=0) > 1
    by_word = np.log(word_p[1] / word_p[0])
    in_class = by_class(_pair_codes)
    pairs, uses = np.unique(np.concatenate(in_class), return_counts=True)
    before, after = pairs >> 32, pairs & 0xFFFFFFFF
    shared = uses / np.bincount(before, uses, len(ids))[before]
    word_share = counts.sum(axis=1) @ np.stack(word_p) / counts.sum()
    pair_p = []
    for codes, p in zip(in_class, word_p):
        lower = shared * (p / word_share)[after]
        n = np.bincount(np.searchsorted(pairs, codes), minlength=len(pairs)).astype(float)
        total = np.bincount(before, n, len(ids))[before]
        spared = np.bincount(before, np.minimum(n, DISCOUNT), len(ids))[before]
        pair_p.append(np.where(total > 0, (np.maximum(n - DISCOUNT, 0) + spared * lower) / np.maximum(total, 1), lower))
    often = uses > 1
    return (
        {w: float(by_word[i]) for w, i in ids.items() if known[i]},
        dict(zip(stems, np.log(stem_p[1] / stem_p[0]).tolist())),
        {w: i for w, i in ids.items() if known[i]},
        pairs[often],
        np.log(pair_p[1] / pair_p[0])[often],
    )


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by damped Newton steps; both classes weigh the same."""
    middle, spread = x.mean(), max(x.std(), 1e-9)
    z = np.stack([(x - middle) / spread, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    penalty, fit = np.array([SHRINKAGE, 1e-9]), np.zeros(2)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(fit @ z, -30, 30)))
        slope = z @ (weight * (p - y)) + penalty * fit
        curve = (z * (weight * p * (1 - p))) @ z.T + np.diag(penalty)
        step = np.clip(np.linalg.solve(curve, slope), -1, 1)
        fit -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(fit[0] / spread), float(fit[1] - fit[0] * middle / spread)


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Learn from labelled texts; with only one class (or none) every score is that class's (or 0).

    A quarter of the texts only fits the curve from log-likelihood ratio to score,
    because ratios of texts that were counted themselves look too certain.
    """
    kept = _distinct_texts(texts)
    texts, y = [texts[i] for i in kept], np.array([int(toxic[i]) for i in kept], np.int64)
    if len(set(y.tolist())) < 2:
        return ToxicityModel({}, {}, {}, np.zeros(0, np.int64), np.zeros(0), 0.0, 30.0 if y.any() else -30.0)
    fits = np.zeros(len(y), bool)
    for c in (0, 1):
        fits[np.flatnonzero(y == c)[3::4]] = True
    counts = ~fits
    if len(set(y[fits].tolist())) < 2:
        fits[:] = counts[:] = True
    part = ToxicityModel(*_ratios([t for t, k in zip(texts, counts) if k], y[counts]), 1.0, 0.0)
    slope, offset = _fit_curve(part.evidence([t for t, k in zip(texts, fits) if k]), y[fits])
    return ToxicityModel(*_ratios(texts, y), slope, offset)


class StoredModel:
    """A pickled model; what is sent of it to other processes arrives as the model itself."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self):
        return pickle.loads, (self.data,)


def train_on(docs: DataFrame, labels: DataFrame, key: str, text: str = "text", toxic: str = "toxic", texts_per_class: int = 4000) -> StoredModel:
    """Learn from at most ``texts_per_class`` labelled texts of each class, those with the smallest hashes.

    Rows whose label is null or neither 0 nor 1 teach nothing, and repeated ones teach once.  Only keys
    and hashes meet the labels and decide what is taken; then just the taken texts leave the scan, for
    one task that learns the model.  The driver only passes the model on.
    """
    texts = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    known = labels.select(key, F.col(toxic).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1)).distinct()
    hashes = stored(texts.select(key, "hash").join(known, key), "label-hashes")
    taken = F.lit(False)
    for c in (0, 1):
        last = hashes.where(F.col("toxic") == c).select("hash").distinct().orderBy("hash").limit(texts_per_class).agg(F.max("hash")).first()[0]
        if last is not None:
            taken = taken | ((F.col("toxic") == c) & (F.col("hash") <= last))
    picked = stored(hashes.where(taken).dropDuplicates(["toxic", "hash"]), "picked-texts")
    sample = texts.join(picked, [key, "hash"]).select("toxic", "hash", "text").repartition(1)
    learnt = sample.mapInPandas(_learn, "model binary").first()
    return StoredModel(bytes(learnt[0]) if learnt else pickle.dumps(train([], [])))


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pickled model of all rows of a task."""
    rows = pd.concat([pd.DataFrame({"toxic": [], "hash": [], "text": []}), *batches]).sort_values(["toxic", "hash"])
    yield pd.DataFrame({"model": [pickle.dumps(train(rows["text"].tolist(), rows["toxic"].tolist()))]})


def toxicity_score(text: Column, model: ToxicityModel | StoredModel, spark: SparkSession) -> Column:
    """Score from 0 to 1 of each text, higher where the toxic model explains it better.

    Null, empty and word-free texts get the score of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        texts = [None if t is None else t for t in batch]
        parts = [shared.value.scores(texts[i : i + 500]) for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
