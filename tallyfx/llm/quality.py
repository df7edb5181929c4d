"""Quality rules: a table of thresholds compiled into one projection.

Every measure and every rule is a built-in column expression, so any set of
rules is one pass over the texts, without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: The commonest short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was as be with by this are at from or an not "
    "der die das und ist nicht von zu den mit ein eine dem des im auf als auch "
    "le la les un une et est de du que qui en dans pour sur pas au par avec il elle "
    "el los las y es del se por con para no su al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure of ``text_measures`` per ``of`` must lie from ``least`` to ``most``; None leaves a side open."""

    measure: str
    of: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", "text", least=50),
    Rule("word_chars", "n_words", least=3, most=12),
    Rule("n_symbols", "n_words", most=0.1),
    Rule("n_stop_words", "n_words", least=0.06),
    Rule("n_dup_lines", "n_lines", most=0.5),
    Rule("n_repeat_words", "n_words", most=0.5),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """Array of the runs of characters other than space and the controls 9 to 13."""
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def _repeat_words(words: Column) -> Column:
    """Number of words inside three-word windows that the text holds twice or more.

    Windows are compared by their 64-bit hash.  Most texts repeat none, which a set
    of the hashes tells; for the others, equal windows are neighbours once sorted.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), F.lit(1), F.size(words) - 2
    )

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered, lambda w, i: (w["hash"] == F.get(ordered, i + 1)["hash"]) | (w["hash"] == F.get(ordered, i - 1)["hash"])
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_with(F.sort_array(placed), covered))

    return F.when(F.size(words) < 4, 0).otherwise(_with(windows, count))


def text_measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Struct of counts (long) for a text; a null text counts as an empty one, with all counts 0.

    ``word_chars`` are the characters in words, ``n_lines`` the lines that hold a word and
    ``n_dup_lines`` those of them equal to an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    solid = F.length(F.translate(text, WHITE_SPACE, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    listed = [w.lower() for w in stop_words]

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            solid.cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("kinds"))).alias("lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(listed))).cast("long").alias("n_stop_words"),
        )

    return _with(text_words(text), counts)


def passes(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True where the measures keep every rule; a rule over nothing (no words, no lines) is kept."""

    def value(name: str) -> Column:
        if name == "n_lines":
            return measures["lines"]["n"]
        if name == "n_dup_lines":
            return measures["lines"]["n"] - measures["lines"]["kinds"]
        return F.lit(1) if name == "text" else measures[name]

    # Compared as products: there is nothing to divide by in an empty text.
    checks = [value(r.measure) >= r.least * value(r.of) for r in rules if r.least is not None]
    checks += [value(r.measure) <= r.most * value(r.of) for r in rules if r.most is not None]
    return reduce(and_, checks, F.lit(True))


def keeps(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True where a text keeps every rule, for use in a filter."""
    return _with(text_measures(text), lambda m: passes(m, rules))
