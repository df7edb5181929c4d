"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads windows of bytes from both ends, labels every position and pools the
labels of the whole text.  It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
HIDDEN = 12
WINDOW_BYTES = 64
WINDOWS_AT_ONCE = 2048
TRAIN_STEPS = 300
TRAIN_WINDOWS = 192
TEXTS_PER_LANGUAGE = 1500
LEARNING_RATE = 0.02

Weights = dict[str, np.ndarray]


def _squash(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    p = np.exp(x - x.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _run(codes: np.ndarray, w: Weights, side: str, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states (time, unit, window) of one direction; ``keep`` also returns what backpropagation needs."""
    table, gates, new = w[f"in_{side}"], w[f"gates_{side}"], w[f"new_{side}"]
    h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
    states, steps = np.empty((len(codes), *h.shape), np.float32), []
    for t in range(len(codes)) if side == "ahead" else range(len(codes) - 1, -1, -1):
        x = table.take(codes[t], axis=1, mode="clip")  # a byte is always in range; checking for it takes half the time
        both, fresh = x[: 2 * HIDDEN], x[2 * HIDDEN :]
        both += gates @ h
        update, reset = _squash(both)[:HIDDEN], both[HIDDEN:]
        fresh += new @ (reset * h)
        np.tanh(fresh, out=fresh)
        if keep:
            steps.append((t, h, update, reset, fresh))
        change = np.subtract(fresh, h, out=states[t])
        change *= update
        change += h
        h = states[t]
    return states, steps


def _labels(codes: np.ndarray, w: Weights) -> np.ndarray:
    """Probability of each language at every position: (time, language, window)."""
    codes = codes.astype(np.intp)
    return _softmax(w["out_ahead"] @ _run(codes, w, "ahead")[0] + w["out_back"] @ _run(codes, w, "back")[0] + w["bias"])


def _gradients(codes: np.ndarray, target: np.ndarray, w: Weights) -> Weights:
    """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
    codes = codes.astype(np.intp)
    runs = {side: _run(codes, w, side, keep=True) for side in ("ahead", "back")}
    error = _softmax(sum(w[f"out_{s}"] @ runs[s][0] for s in runs) + w["bias"])
    error[:, target, np.arange(codes.shape[1])] -= 1
    error /= codes.size
    found = {"bias": error.sum(axis=(0, 2))[:, None]}
    for side, (states, steps) in runs.items():
        found[f"out_{side}"] = np.tensordot(error, states, axes=([0, 2], [0, 2]))
        gates, new = (np.zeros_like(w[f"{name}_{side}"]) for name in ("gates", "new"))
        from_labels, back = w[f"out_{side}"].T @ error, np.zeros(states.shape[1:], np.float32)
        inputs = np.empty((3 * HIDDEN, *codes.shape), np.float32)
        for t, h, update, reset, fresh in reversed(steps):
            back = back + from_labels[t]
            d_fresh = back * update * (1 - fresh**2)
            d_held = w[f"new_{side}"].T @ d_fresh
            d_both = np.concatenate([back * (fresh - h) * update * (1 - update), d_held * h * reset * (1 - reset)])
            new += d_fresh @ (reset * h).T
            gates += d_both @ h.T
            inputs[: 2 * HIDDEN, t], inputs[2 * HIDDEN :, t] = d_both, d_fresh
            back = back * (1 - update) + d_held * reset + w[f"gates_{side}"].T @ d_both
        table = np.stack([np.bincount(codes.ravel(), unit.ravel(), 256) for unit in inputs])
        found |= {f"in_{side}": table, f"gates_{side}": gates, f"new_{side}": new}
    return found


def _windows(text: bytes) -> np.ndarray:
    """All bytes of a text in windows of WINDOW_BYTES; the last is filled up with spaces."""
    filled = text + b" " * (-len(text) % WINDOW_BYTES)
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW_BYTES)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: Weights

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its pooled probability for each text; ``und`` and 0 if no language was learnt."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        pooled, sizes = np.zeros((len(texts), len(self.languages))), np.ones(len(texts))
        waiting: list[tuple[int, np.ndarray]] = []

        def label() -> None:
            codes = np.concatenate([windows for _, windows in waiting])
            owners = np.repeat([i for i, _ in waiting], [len(windows) for _, windows in waiting])
            p = _labels(np.ascontiguousarray(codes.T), self.weights).sum(axis=0).T
            np.add.at(pooled, owners, p)
            waiting.clear()

        held = 0
        for i, text in enumerate(texts):
            windows = _windows(text.encode("utf-8", "replace"))
            sizes[i] = max(1, windows.size)
            for start in range(0, len(windows), WINDOWS_AT_ONCE):
                part = windows[start : start + WINDOWS_AT_ONCE]
                if held + len(part) > WINDOWS_AT_ONCE and waiting:
                    label()
                    held = 0
                waiting.append((i, part))
                held += len(part)
        if waiting:
            label()
        best = pooled.argmax(axis=1)
        return [self.languages[b] for b in best], np.clip(pooled[np.arange(len(texts)), best] / sizes, 0, 1)


def train(texts: list[str], languages: list[str], steps: int = TRAIN_STEPS) -> LanguageModel:
    """Learn from labelled texts; every language gets the same number of windows per step."""
    names = sorted(set(languages))
    pools = {n: [w for t, lang in zip(texts, languages) if lang == n for w in [_windows(t.encode("utf-8", "replace"))] if len(w)] for n in names}
    names = [n for n in names if pools[n]]
    if not names:
        return LanguageModel([], {})
    rng, k = np.random.default_rng(7), len(names)
    draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    w: Weights = {"bias": np.zeros((k, 1), np.float32)}
    for side in ("ahead", "back"):
        w |= {f"in_{side}": draw(3 * HIDDEN, 256), f"gates_{side}": draw(2 * HIDDEN, HIDDEN), f"new_{side}": draw(HIDDEN, HIDDEN), f"out_{side}": draw(k, HIDDEN)}
    data = [np.concatenate(pools[n]) for n in names]
    mean, square = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if k > 1 else 1):
        target = np.arange(TRAIN_WINDOWS) % k
        codes = np.stack([data[c][rng.integers(len(data[c]))] for c in target]).T
        rate = LEARNING_RATE * (1 - 0.9 * step / steps)
        for name, g in _gradients(codes, target, w).items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            w[name] -= (rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(names, w)


def train_on(labelled: DataFrame, text: str, language: str, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``texts_per_language`` texts of each language, picked by a hash of the text.

    Rows without a language or text teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(text).alias("mark"))
    rows = rows.where(F.col("language").isNotNull() & F.coalesce(F.length("text") > 0, F.lit(False)))
    order = Window.partitionBy("language").orderBy("mark", "text")
    # A training row is a few windows from the middle of a text; the network reads whole texts when it predicts.
    piece = F.expr(f"substring(text, greatest(1, cast(length(text) / 2 as int) - {4 * WINDOW_BYTES}), {8 * WINDOW_BYTES})")
    picked = rows.select(piece.alias("text"), "language", "mark").withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    sample = picked.orderBy("language", "place").select("text", "language").toPandas()
    return train(sample["text"].tolist(), sample["language"].tolist())


def language_of(text: Column, model: LanguageModel, spark) -> Column:
    """Struct (lang_pred, score) of each whole text; null and letter-free texts are ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batch: pd.Series) -> pd.DataFrame:
        languages, scores = shared.value.predict([t or "" for t in batch])
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    silent = ~F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(silent, none).otherwise(predicted(text))
