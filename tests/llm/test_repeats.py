"""Repeated passages against a count of every window."""

import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import repeats


def plain_spans(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    found = []
    for t in data:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(int)))
        found.append([(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])])
    return data, found


def made_up_texts():
    """Invented texts: copies, near copies, shared passages in many places, repeated lines and odd rows."""
    draw = random.Random(4)

    def prose(n):
        return "".join(draw.choice("abcdeé \n") for _ in range(n))

    shared, long = [prose(n) for n in (60, 75, 90, 300)], prose(900)
    texts = [None, "", "short", long, long, long[:400] + "X" + long[401:], long[250:], "ab" * 200, "ab" * 100 + "c", "z" * 70, "line of text\n" * 30]
    for _ in range(60):
        texts.append("".join(draw.choice([prose(draw.randint(1, 90)), draw.choice(shared)]) for _ in range(6)))
    return texts


@pytest.mark.parametrize("crowded, part", [(50_000, 1 << 18), (3, 700)])
def test_removed_bytes_equal_those_of_repeated_windows(spark, monkeypatch, crowded, part):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts, length = made_up_texts(), 64
    table = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, unrepeated string, start int")
    found = repeats.without_repeats(table, length=length, core=20).collect()
    data, spans = plain_spans(texts, length)
    expected = Counter()
    for t, removed in zip(data, spans):
        edges = [0, *[x for span in removed for x in span], len(t)]
        expected[b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])), tuple(removed)] += 1
    assert Counter((bytes(r["unrepeated"]["kept"]), tuple((s["start"], s["end"]) for s in r["unrepeated"]["removed"])) for r in found) == expected
    assert repeats.without_repeats(table.limit(0)).count() == 0


def test_long_texts_in_parts(monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 500)
    batch = repeats.pa.RecordBatch.from_pydict({"text": ["a" * 100, "b" * 1234, None, "c" * 500, "d" * 3]})
    seen = Counter()
    for data, offsets, rows, places in repeats._parts(batch, 64):
        assert len(data) <= 500
        for row, place, a, b in zip(rows.tolist(), places.tolist(), offsets, offsets[1:]):
            seen.update((row, place + i) for i in range(b - a - 63))
    assert seen == Counter([(0, i) for i in range(37)] + [(1, i) for i in range(1171)] + [(3, i) for i in range(437)])


def test_index_family_reports_each_repeated_row_once():
    draw = np.random.default_rng(8)
    family, keys, found = repeats.IndexFamily(), draw.integers(0, 3000, 4000), []
    for start in range(0, 4000, 100):
        rows = repeats.pa.table({"row": np.arange(start, start + 100)})
        found += [r for part in family.add(keys[start : start + 100], rows) for r in part.column("row").to_pylist()]
    count = np.bincount(keys)
    assert sorted(found) == np.flatnonzero(count[keys] > 1).tolist() and len(family.levels) < 8
