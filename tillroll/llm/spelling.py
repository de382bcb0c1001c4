"""Spelling variants: words of a corpus that are one edit away from a far more frequent word.

**Finding near words.**  Letters are hashed to a handful of symbols, so every
word has a reduced word.  If two words differ by one inserted, deleted or
replaced letter, their reduced words are equal or differ by one such edit as
well.  The full one-edit neighbourhood of a reduced word over so few symbols is
short; it is generated for every word and joined with the reduced vocabulary.
Two words could meet from both sides, so a neighbour is looked up from the
smaller reduced word only.  The pairs that meet are then verified on the
original words.  Nothing is missed.
Letter runs too long for a neighbourhood are found by the half that an edit leaves alone.

The number of symbols follows the size of the vocabulary, which keeps the words
that share a reduced word few however many words there are.

Null and empty texts have no words.  Documents are counted as often as they
occur.  An empty table gives an empty result; columns besides the text are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

#: Shortest word, in letters, that is looked at.
MIN_LETTERS = 7
#: Fewest occurrences of a word.
MIN_COUNT = 2
#: How many times as frequent a word's form must be.
FORM_RATIO = 10
#: Letters of a word: A to Z in lower case, and U+00C0 to U+00FF as they are.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
#: Longest word whose neighbourhood is generated; it grows with the square of the length.
LONG_WORD = 20
#: Most symbols with which the reduced form of such a word still fits a long.
MOST_SYMBOLS = 7
#: Distinct spellings that a task counts before it hands its counts on.
COUNTED_WORDS = 200_000


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) of every word of at least ``min_letters`` letters, A to Z in lower case."""
    find = re.compile(f"[A-Z{LETTERS}]{{{min_letters},}}").finditer

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [word.encode().lower().decode() for word in counts]  # bytes know only A to Z
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(map(re.Match.group, find(value.as_py() or "")))
                if len(counts) >= COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def symbols_for(words: int) -> int:
    """Symbols of the reduced alphabet for a vocabulary: enough that reduced words of ten letters outnumber it."""
    return min(max(3, math.ceil(words ** (1 / 10))), MOST_SYMBOLS)


def reduced(word: Column, symbols: int) -> Column:
    """The word with every letter replaced by its symbol, as a number with one digit a letter after a leading 1."""
    digits = "".join(str(crc32(letter.encode()) % symbols) for letter in LETTERS)
    return F.conv(F.concat(F.lit("1"), F.translate(word, LETTERS, digits)), symbols, 10).cast("long")


def neighbourhood(words: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """All different words at most one edit away from each of the reduced ``words``.

    Returns the place in ``words`` and the neighbour, the word itself included.
    """
    places, found = [np.arange(len(words))], [words]

    def keep(chosen: np.ndarray, edited: np.ndarray) -> None:
        places.append(np.flatnonzero(chosen))
        found.append(edited[chosen])

    unit = 1  # of the digit in question
    inside = words >= symbols  # has that digit after the leading 1
    while inside.any():
        after, here, before = words % unit, words // unit % symbols, words // unit // symbols
        last = (unit == 1) | (words // max(unit // symbols, 1) % symbols != here)
        keep(inside & last, before * unit + after)  # of equal letters in a row, only the last is deleted
        for symbol in range(symbols):
            keep(inside & (here != symbol), (before * symbols + symbol) * unit + after)
            keep(inside & (here != symbol), ((before * symbols + here) * symbols + symbol) * unit + after)
        unit *= symbols
        ended, inside = inside, words // unit >= symbols
        for symbol in range(symbols):  # in front of the whole word
            front = ended & ~inside
            keep(front, (symbols + symbol) * unit + words % unit)
    return np.concatenate(places), np.concatenate(found)


def _halves(word: Column) -> Column:
    """Array of keys of which two words one edit apart share one: the half before or after the edit.

    The halves are those of the shorter word, which is the word itself or one letter less.
    """
    def keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        ends = (("start", F.left(word, half)), ("end", F.right(word, shorter - half)))
        return [F.concat_ws(" ", F.lit(name), shorter, part) for name, part in ends]

    return F.array(*keys(F.length(word)), *keys(F.length(word) - 1))


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """(word, n, near, near_n): every word of ``words`` (word, n) with every other that is exactly one edit away."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                rows = batch.slice(i, 4096)
                own = rows.column("own").to_numpy()
                places, keys = neighbourhood(own, symbols)
                larger = keys >= own[places]
                places, keys = places[larger], keys[larger]
                asked = [rows.column(name).take(pa.array(places)) for name in ("word", "n")]
                yield pa.RecordBatch.from_arrays([*asked, pa.array(keys), pa.array(keys == own[places])], ["word", "n", "key", "same"])

    length, own = F.length("word"), reduced(F.col("word"), symbols)
    near = [F.col("word").alias("near"), F.col("n").alias("near_n")]
    verified = F.levenshtein("word", "near", 1) == 1

    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = words.where(length <= LONG_WORD).select("word", "n", own.alias("own"))
    asked = short.repartition(parts, "word").mapInArrow(look_up, "word string, n long, key long, same boolean")
    pairs = asked.join(short.select(*near, F.col("own").alias("key")), "key").where(verified & (~F.col("same") | (F.col("word") < F.col("near"))))

    ends = F.explode(_halves(F.col("word"))).alias("key")
    asked = words.where(length > LONG_WORD).select("word", "n", ends)
    long = asked.join(words.where(length >= LONG_WORD).select(*near, ends), "key")
    once = (F.length("near") == LONG_WORD) | (F.col("word") < F.col("near"))
    pairs = pairs.select("word", "n", "near", "near_n").unionByName(long.where(verified & once).drop("key").distinct())
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form) lead to in the end.

    Each round doubles the steps taken.  A form is more frequent than its word,
    so the steps never run in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def variants(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    n_near counts the words one edit away.  form is the most frequent of them
    (of equals the first in code-point order) if it occurs at least ``ratio``
    times as often as the word, else null.  root is where forms lead to in the
    end, the word itself if it has none.  ``ratio`` must be over 1.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word")
    words = stored(word_counts(docs, text, min_letters).where(F.col("n") >= min_count), "spelling-words")
    near = near_words(words, symbols_for(words.count()))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = stored(
        words.join(best, "word", "left").withColumn("has_form", -F.col("best.less") >= ratio * F.col("n")).select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("has_form"), F.col("best.near")).alias("form"), F.when(F.col("has_form"), -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
