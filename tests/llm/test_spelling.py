"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np

from tillroll.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    found = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts():
    """Invented words, misspelt on purpose at several rates, with accents and odd letters."""
    draw = random.Random(3)
    words = ["".join(draw.choice("aeiountrséÉ÷") for _ in range(draw.randint(6, 11))) for _ in range(60)]
    texts = [None, "", "123 !", "a" * 5000 + " " + "a" * 4999 + " " + "a" * 5000 + "\n" + "a" * 4999]
    texts += [c * n for c in ("ab", "abé", "x") for n in (13, 14, 19, 20, 21, 22, 23, 40) for _ in range(2)]
    texts += ["ab" * 10 + "c", "ab" * 10 + "c", "c" + "ab" * 10, "c" + "ab" * 10]
    for word in words:
        other, count = word, 2000
        while count > 1:  # a chain of forms
            texts += [f"{other.upper() if draw.random() < 0.2 and other.isascii() else other},"] * count
            at = draw.randrange(len(other))
            other = other[:at] + draw.choice(["", "x", other[at] + "t"]) + other[at + 1 :]
            count //= draw.choice([5, 10, 13])
    return texts + ["abcdefg abcdefgh"] * 2 + ["bcdefgh"] * 2


def test_variants_equal_all_pairs(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n long, word string")
    found = spelling.variants(table).collect()
    expected = plain_variants(texts)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert len(found) == len(expected) and any(f and f != r for f, r, *_ in expected.values())
    assert spelling.variants(table.limit(0)).count() == 0


def test_neighbourhood_is_full():
    letters, words = "012", ["0120", "0", "2221100", "1111111111"]
    places, found = spelling.neighbourhood(np.array([int("1" + w, 3) for w in words]), 3)
    for i, word in enumerate(words):
        full = {word} | {word[:i] + word[i + 1 :] for i in range(len(word))}
        full |= {word[:i] + s + word[i + k :] for s in letters for i in range(len(word) + 1) for k in (0, 1)}
        assert sorted(found[places == i].tolist()) == sorted(int("1" + w, 3) for w in full)
