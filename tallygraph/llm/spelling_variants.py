"""Group the spelling variants of a corpus's words around their commonest spelling.

Letters are reduced to eight symbols.  Words that are one edit apart have reduced words that are
equal or one edit apart, and over eight symbols a word's one-edit neighbourhood is small enough to
be written out in full.  Joining the neighbourhoods with the reduced vocabulary gives candidates,
which are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.session import reliable_checkpoint

RUN = "A-Za-zÀ-ÿ"  # characters of words
MIN_LENGTH = 6
MIN_COUNT = 5  # occurrences of a word, at least
RATIO = 5  # a word's form occurs at least this many times as often
SYMBOLS = 8
HELD_WORDS = 500_000  # distinct words that a task adds up before it passes them on
CELLS = 1_000_000  # neighbours computed at once, about
_BASE = np.uint64(SYMBOLS + 1)  # a reduced word is a number in this base, its first symbol being the last digit
_INVERSE = np.uint64(pow(SYMBOLS + 1, -1, 1 << 64))


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word, n: words of at least ``min_length`` letters that occur ``min_count`` times or more in ``text``."""
    pattern = re.compile(f"[{RUN}]{{{min_length},}}")

    def count(frames):
        held = Counter()
        for frame in frames:
            for text in frame["text"]:
                # lower() of bytes changes A-Z only
                held.update(pattern.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame(list(held.items()), columns=["word", "n"])
                    held = Counter()
        yield pd.DataFrame(list(held.items()), columns=["word", "n"])

    found = docs.where("text is not null").select("text").mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduce_letters(words: list[str]) -> np.ndarray:
    """Symbols (1 to 8) of equally long words, one row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return (codes % SYMBOLS + 1).astype(np.uint64)


def _numbers(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value of each place, and the value of each row's first 0, 1, 2, ... symbols (modulo 2^64)."""
    places = np.cumprod(np.full(symbols.shape[1] + 1, _BASE)) * _INVERSE
    heads = np.zeros((len(symbols), symbols.shape[1] + 1), np.uint64)
    np.cumsum(symbols * places[:-1], 1, out=heads[:, 1:])
    return places, heads


def neighbourhood(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and numbers of all reduced words at most one edit from each row, each once."""
    places, heads = _numbers(symbols)
    every, whole = np.arange(len(symbols)), heads[:, -1]
    # removing any symbol of a run of equal ones gives the same word, and so does adding one to it
    first = np.ones(symbols.shape, bool)
    first[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    row, at = np.nonzero(first)
    rows, numbers = [every, row], [whole, heads[row, at] + (whole[row] - heads[row, at + 1]) * _INVERSE]
    for symbol in range(1, SYMBOLS + 1):
        row, at = np.nonzero(symbols != symbol)
        head, added = heads[row, at], np.uint64(symbol) * places[at]
        rows += [row, row, every]
        numbers += [
            whole[row] + added - symbols[row, at] * places[at],
            head + added + (whole[row] - head) * _BASE,
            whole + np.uint64(symbol) * places[-1:],
        ]
    return np.concatenate(rows), np.concatenate(numbers)


def _by_length(frame: pd.DataFrame):
    """Parts of ``frame`` whose words are equally long, with a bounded number of letters."""
    for length, part in frame.groupby(frame["word"].str.len()):
        step = max(1, CELLS // (2 * length * SYMBOLS))
        for at in range(0, len(part), step):
            yield part[at : at + step]


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other, other_n of all pairs of ``words`` that are exactly one edit apart, in both orders."""

    def number(frames):
        for frame in frames:
            for part in _by_length(frame):
                yield part.assign(reduced=_numbers(reduce_letters(part["word"].tolist()))[1][:, -1].astype(np.int64))

    def expand(frames):
        for frame in frames:
            for part in _by_length(frame):
                reduced = part["reduced"].to_numpy()
                row, near = neighbourhood(reduce_letters(part["word"].tolist()))
                yield pd.DataFrame({"reduced": reduced[row], "near": near.astype(np.int64)})

    numbered = reliable_checkpoint(words.select("word", "n").mapInPandas(number, "word string, n long, reduced long"))
    letters = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
    symbols = "".join(str(ord(c) % SYMBOLS) for c in letters)
    # very long words with different symbols can share a number; each of them is expanded
    distinct = numbered.groupBy("reduced", F.translate("word", letters, symbols)).agg(F.min("word").alias("word"))
    others = numbered.select(F.col("reduced").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # each row becomes more than a hundred, so the few rows are spread out first
    distinct = distinct.select("word", "reduced").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    candidates = distinct.mapInPandas(expand, "reduced long, near long").join(others, "near")
    pairs = numbered.join(candidates.drop("near"), "reduced").where(F.levenshtein("word", "other", 1) == 1)
    return pairs.select("word", "n", "other", "other_n").distinct()


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near, form_n of every row of ``words`` (word, n; each word once).

    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced character.
    ``form`` is the commonest of them (of equally common ones the first in code-point order) if
    it occurs at least ``ratio`` times as often, else null; ``root`` is reached by following forms
    to the last, and is the word itself without a form.
    """
    words = reliable_checkpoint(words)
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    form_n = -F.col("best.col1")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.other").alias("form"), form_n.alias("form_n"))).alias("to")
    )
    found = reliable_checkpoint(found.select("word", "to.form", "n", "n_near", "to.form_n"))
    roots = _follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(links: DataFrame) -> DataFrame:
    """``links`` (word, root) with each root replaced by the end of its chain.

    Every round doubles the length that is covered, and counts grow along a chain, so few are needed.
    """
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = reliable_checkpoint(longer)
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        links = longer.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Variant groups of the words of ``docs`` (text): word, form, root, n, n_near, form_n.

    Words are longest runs of letters up to U+00FF, A-Z in lower case.  Null and empty texts have
    none, repeated rows count each time, and other columns don't matter.  No words give no rows.
    """
    return group_spellings(count_words(docs))
