"""Encoding, counting after edits, and packing, against the tokenizer libraries and exhaustive search."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import byte_bpe, length_buckets, token_counts

PIECES = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "'s", "12", "é", "漢字", "🙂", "!", "...", " word", "<|endoftext|>", "aaaa", "²", "-----"]


def made_up_texts(n, length=14):
    draw = random.Random(1)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, length))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


def test_ids_equal_the_librarys(tokenizer):
    library, ours = Tokenizer.from_file(tokenizer), byte_bpe.load(tokenizer)
    for text in [*made_up_texts(3000), "x" * 50_000, "ab" * 20_000 + " end"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
        assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_tables(spark, tokenizer):
    texts = [None, "", "The same. The same.", "The same. The same.", *made_up_texts(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer).collect()
    assert sorted((r["doc_id"], r["decoded"]) for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    both = byte_bpe.round_trip(docs, tokenizer).select("doc_id", "token_ids", "decoded").collect()
    assert sorted(both) == sorted((r["doc_id"], r["token_ids"], r["decoded"]) for r in rows)
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), tokenizer), tokenizer).count() == 0


def test_counts_follow_edits(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 8)
    count, draw = token_counts.counter(vocabulary), random.Random(2)
    for text in made_up_texts(300, 60):
        tree = token_counts.CountedText(text, count)
        for new in made_up_texts(4, 4):
            start = draw.randint(0, len(text))
            end = draw.randint(start, min(len(text), start + 12))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert (tree.text, tree.tokens) == (text, count(text))


def test_an_edit_encodes_only_its_surroundings(vocabulary):
    text = "Some words of a long text. " * 5000
    tree = token_counts.CountedText(text, token_counts.counter(vocabulary))
    before = tree.encoded_chars
    tree.replace(60_000, 60_010, "other")
    assert tree.encoded_chars - before < 3000


def test_clean_up_edits(spark, vocabulary):
    text = "Write to jo@example.com now.\nSame line here.\nSame line here.\nEnd."  # made up
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = token_counts.edit_counted(token_counts.count_leaves(token_counts.clean_up_edits(docs), vocabulary), vocabulary)
    rows = {r["doc_id"]: r for r in found.collect()}
    count = token_counts.counter(vocabulary)
    assert rows[1]["n_edits"] == 2
    assert rows[1]["n_tokens_edited"] == count("Write to [email] now.\nSame line here.\nEnd.")
    assert rows[2]["n_tokens"] == rows[3]["n_tokens_edited"] == 0


def test_stored_leaves_take_edit_after_edit(spark, vocabulary, tmp_path):
    text = "Some words of a long text. " * 2000
    docs = spark.createDataFrame([(1, text, "x"), (2, None, None), (3, "short", "y")], "doc_id long, text string, edited string")
    table, count = token_counts.count_leaves(docs, vocabulary), token_counts.counter(vocabulary)
    for step, (start, new) in enumerate([(30_000, "other"), (100, "a much longer piece of text " * 50), (0, "")]):
        path = str(tmp_path / f"leaves-{step}")
        table.write.parquet(path)
        asked = spark.read.parquet(path).withColumn("edits", F.expr(f"IF(doc_id = 1, array(struct({start} AS start, {start + 9} AS end, '{new}' AS new)), NULL)"))
        table = token_counts.edit_counted(asked, vocabulary).drop("edits")
        rows = {r["doc_id"]: r for r in table.collect()}
        before, text = text, text[:start] + new + text[start + 9 :]
        assert (rows[1]["text"], rows[1]["n_tokens"], rows[1]["n_tokens_edited"]) == (text, count(before), count(text))
        assert rows[1]["chars_encoded_again"] < 5000 and rows[3]["chars_encoded_again"] == 0
        assert (rows[2]["n_tokens_edited"], rows[2]["leaves"], rows[3]["edited"]) == (0, [], "y")
    with pytest.raises(ValueError):
        token_counts.CountedText("another text", count, [(3, 1)])


def test_borders_have_the_least_padding():
    draw = np.random.default_rng(3)
    for buckets in (1, 2, 3, 9):
        lengths, counts = np.unique(draw.integers(1, 60, 7)) * 8, draw.integers(1, 50, 7)
        counts = counts[: len(lengths)]

        def padded(borders):
            return sum(min(b for b in borders if b >= n) * c for n, c in zip(lengths, counts))

        best = min(padded([*chosen, lengths[-1]]) for k in range(buckets) for chosen in combinations(lengths[:-1], min(k, len(lengths) - 1)))
        assert padded(length_buckets.bucket_borders(lengths, counts, buckets)) == best


def test_many_different_lengths_leave_short_documents_unpadded(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "IF(id < 4000, 8 * (id + 1), 8) AS n")
    packed = length_buckets.pack(docs, "n", "doc_id")
    assert packed.where("n = 8").select("padded_length").distinct().collect() == [(8,)]
    assert packed.select("padded_length").distinct().count() == length_buckets.BUCKETS


def test_batches_are_full_and_within_budget(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "SHARE_ROWS", 50)
    lengths = [None, 0, 5000, *[int(x) for x in np.random.default_rng(4).integers(1, 300, 700)], *[40] * 300]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n long")
    rows = length_buckets.pack(docs, "n", "doc_id", buckets=4, budget=2048).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(lengths)))
    batches = {}
    for r in rows:
        assert (r["n"] or 0) <= r["padded_length"]
        batches.setdefault(r["padded_length"], {}).setdefault(r["batch"], []).append(r["place"])
    for padded, found in batches.items():
        room = max(1, 2048 // padded)
        assert sorted(found) == list(range(len(found)))
        assert all(sorted(places) == list(range(room)) for batch, places in found.items() if batch < len(found) - 1)
        assert len(found[len(found) - 1]) <= room
    assert length_buckets.pack(docs.limit(0), "n", "doc_id").count() == 0
