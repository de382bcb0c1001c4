"""Language, word-pair model, personal data and URL rules: held-out figures and plain counterparts."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import kneser_ney, language_id, personal_data, url_rules


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    rows = language_id.document_languages(spark, str(data_dir / "sf0.01")).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert sum(r["rejected"] for r in rows) <= 0.01 * len(rows)


def test_texts_without_language(spark):
    words = {"en": "the cat and the dog went out with them", "de": "der Hund und die Katze gingen mit ihnen hinaus"}
    draw = random.Random(1)
    train = [(i, " ".join(draw.choices(words[lang].split(), k=30)), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame([*train, (900, None, "en"), (901, "the dog", None)], "doc_id long, text string, lang string")
    model = language_id.fit(table)
    odd = [(1, None), (2, "123 !!"), (3, "漢字仮名交じり文の例です" * 20), (4, "THE DOG AND the cat " * 9000), (5, "")]
    found = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 4, 5)] == ["und", "und", "en", "und"]
    assert [found[i]["rejected"] for i in range(1, 6)] == [True, True, True, False, True]
    nothing = language_id.identify(table, language_id.fit(table.limit(0)))
    assert nothing.where("lang_pred = 'und' and rejected").count() == table.count()


def test_one_long_text_leaves_the_limits_of_shorter_ones(spark):
    draw = random.Random(2)
    words = "the cat and the dog went out with them".split()
    train = [(i, " ".join(draw.choices(words, k=30)), "en") for i in range(200)] + [(900, "the dog and the cat " * 9000, "en")]
    model = language_id.fit(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    unlike = "漢字仮名交じり文の例です"
    assert model.predict(pa.array([unlike * 3, unlike * 20, "the dog went out"]))[2].tolist() == [True, True, False]
    usual = {7: [0.5] * 200, 8: [0.6] * 200}
    for odd in ({9: [0.01]}, {20: [0.01]}):
        assert language_id.usual_lowest(usual | odd)[[7, 8]] == pytest.approx([0.5, 0.6], abs=0.01)


def pair_model(texts):
    """Interpolated Kneser-Ney by plain counting, with the discounts given."""
    tokens = [[*t.lower().split(), None] for t in texts]
    pairs = Counter(p for t in tokens for p in zip([None, *t], t))
    words, before = Counter(w for t in tokens for w in t), Counter(w for _, w in pairs)

    def probability(u, w, pair_discounts, word_discounts):
        word = (before[w] - word_discounts[min(before[w], 3)]) / len(pairs)
        word += sum(word_discounts[min(n, 3)] for n in before.values()) / len(pairs) / (len(words) + 1)
        if not words[u]:
            return word
        mass = sum(pair_discounts[min(n, 3)] for (first, _), n in pairs.items() if first == u)
        return (pairs[u, w] - pair_discounts[min(pairs[u, w], 3)] + mass * word) / words[u]

    return words, probability


def test_scores_equal_plain_counting(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("a b c d e f g H".split(), weights=[9, 5, 4, 3, 2, 1, 1, 1], k=draw.randint(0, 12))) for _ in range(200)]
    model = kneser_ney.fit(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))
    words, probability = pair_model([*texts, ""])
    assert (model.tokens, model.words) == (sum(words.values()), len(words))
    asked = ["a b", "", "zz a", "h A a", "a zz zz b", *texts[:20]]
    found = model.score(pa.array(asked))
    for i, text in enumerate(asked):
        tokens = [*text.lower().split(), None]
        expected = sum(log10(probability(u, w, model.pair_discounts, model.word_discounts)) for u, w in zip([None, *tokens], tokens))
        assert found["score"][i] == pytest.approx(expected)
    for first in ("a", "h", None, "zz"):
        total = sum(probability(first, w, model.pair_discounts, model.word_discounts) for w in [*words, "unseen"])
        assert total == pytest.approx(1)


@pytest.mark.parametrize("rare", [0, 400])  # rare words share a bucket with their pairs, frequent ones are spread
def test_scores_of_order_three_equal_plain_counting(spark, rare):
    draw = random.Random(6)
    names = [*"abcdef", *(f"r{i}" for i in range(rare))]
    weights = [9, 5, 4, 3, 2, 1] + [0.05] * rare
    texts = [" ".join(draw.choices(names, weights=weights, k=draw.randint(0, 9))) for _ in range(150)]
    model = kneser_ney.fit(spark.createDataFrame([(t,) for t in texts], "text string"), order=3)
    padded = [[None, None, *t.split(), None] for t in texts]
    triples = Counter(g for t in padded for g in zip(t, t[1:], t[2:]))
    pairs = Counter(g[1:] for g in triples)
    levels = [(triples, model.triple_discounts), (pairs, model.pair_discounts), (Counter(g[1:] for g in pairs), model.word_discounts)]

    def probability(*gram):
        if not gram:
            return 1 / (model.words + 1)
        counts, discounts = levels[3 - len(gram)]
        following = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not following:
            return probability(*gram[1:])
        mass = sum(discounts[min(n, 3)] for n in following)
        return (counts[gram] - discounts[min(counts[gram], 3)] + mass * probability(*gram[1:])) / sum(following)

    asked = ["", "a b", "zz a b", "a zz b a", "f f f", *texts[:20]]
    found = model.score(pa.array(asked))
    words = Counter(w for t in padded for w in t[2:])
    for text, score, base in zip(asked, found["score"], found["base_score"]):
        tokens = [None, None, *text.split(), None]
        assert base == pytest.approx(sum(log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens[2:]))
        assert score == pytest.approx(sum(log10(probability(*g)) for g in zip(tokens, tokens[1:], tokens[2:])))
    for context in ((None, None), (None, "a"), ("a", "b"), ("zz", "a")):
        assert sum(probability(*context, w) for w in [*words, "unseen"]) == pytest.approx(1)


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_dir):
    rows = kneser_ney.document_scores(spark, str(data_dir / "sf0.01")).where("held_out").collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_scores_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = kneser_ney.score(docs, kneser_ney.fit(docs.limit(0))).collect()
    assert [(r["n_tokens"], r["n_known"], r["score"]) for r in rows] == [(3, 0, 0.0), (1, 0, 0.0)]


def plain_spans(text):
    digits = lambda m: [int(c) for c in m[0] if c.isdigit()]
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = digits(m)[::-1]
        if 16 <= len(d) <= 19 and (sum(d[::2]) + sum(2 * x - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_patterns_on_made_up_texts():
    draw = random.Random(4)
    pieces = ["a", "b.", "@", "@", "x-", "1", "22", ".", ".", "3.", " ", "+", "+1", "(", "4111 1111 1111 1111", "é", "%", "-", "255."]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        assert personal_data.base_spans(text) == plain_spans(text)
    assert personal_data.base_spans("a" * 300_000 + " @ " + "1" * 300_000) == []


def test_model_finds_altered_forms(spark):
    """Names, numbers and addresses are made up."""
    draw = random.Random(5)

    def text():
        words = draw.choices("please send it to the office or call again today with thanks".split(), k=12)
        datum = draw.choice([
            f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}",
            f"{draw.choice('abcdef')}{draw.choice('ghijk')}{draw.randint(1, 99)}@example.{draw.choice(['com', 'org'])}",
            ".".join(str(draw.randint(1, 255)) for _ in range(4)),
        ])
        return " ".join([*words[: (at := draw.randint(0, 12))], datum, *words[at:]])

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    model = personal_data.fit(docs)
    found = tried = 0
    for body in (text() for _ in range(100)):
        (kind, start, end), = personal_data.base_spans(body)
        if kind == "phone":
            other = body[:start] + body[start + 1 :]
            tried += 1
            found += [("phone", start, end - 1)] == personal_data.added_spans([other], [[]], model)[0]
    assert tried and found >= 0.7 * tried
    odd = [(1, None), (2, ""), (3, "no data " * 20_000), (4, "write to jo@example.com")]
    table = spark.createDataFrame(odd, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in personal_data.mask(table, model).collect()} == {**dict(odd), 4: "write to [EMAIL]"}
    assert personal_data.fit(docs.limit(0)) is None
    assert personal_data.find(table, None).where("size(added) > 0").count() == 0


def test_long_spans_are_found_at_every_position():
    """The addresses are made up."""

    class Tagger:
        """Tags what stands around an @ within each window."""

        def spans(self, windows):
            texts = ["".join(chr(c - 1) for c in w if c) for w in windows.tolist()]
            return [[("email", *m.span()) for m in re.finditer(r"[a-z.]* ?@ ?[a-z.]*", t)] for t in texts]

    for local, domain in ((20, 20), (40, 36), (60, 60), (64, 180)):
        datum = f"{'a' * local} @ {'b' * (domain - 4)}.com"
        for before in range(0, 1000, 7):
            text = "-" * before + " " + datum + " " + "-" * 900
            assert personal_data.added_spans([text], [[]], Tagger()) == [[("email", before + 1, before + 1 + len(datum))]]


def test_model_learns_from_long_addresses():
    """The addresses are made up."""
    for size in (20, 60, 120):
        text = "write to " + "a" * size + "@example.com today"
        spans = [s for _, found in personal_data.training_windows(text) for s in found]
        assert [kind for kind, *_ in spans] == ["email", "email"]
        assert all(0 <= start < end <= personal_data.WINDOW for _, start, end in spans)


def test_url_rules(spark):
    rules = spark.createDataFrame([*url_rules.CRAWL_RULES, ("com", "/", "allow")], "host string, path string, verdict string")
    urls = [
        ("https://WWW.Example.com/en/1?q=/x", "www.example.com/en/", "allow"), ("http://m.example.com/en/1", "example.com/en/", "block"),
        ("http://myexample.com/en/1", "com/", "allow"), ("http://a.net/fr/", "net/fr/", "block"), ("http://a.net/fr", None, "allow"),
        ("x://net/es/1#/fr/", "net/es/", "block"), (None, None, "allow"), ("example.com/en/", None, "allow"), ("", None, "allow"),
        ("http://example.com?/en/", None, "allow"), ("http://a.net/fr/", "net/fr/", "block"), ("http://" + "a." * 5000 + "net/es/", "net/es/", "block"),
    ]
    pages = spark.createDataFrame([(i, u) for i, (u, *_) in enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    assert found == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(urls)}
    assert url_rules.judge(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_filter_passes_everything_listed(spark):
    listed = spark.range(5000).selectExpr("concat('site', id, '.example') AS host", "'/' AS path", "'block' AS verdict")
    pages = spark.range(10_000).selectExpr("id AS page_id", "concat('http://site', id, '.example/x') AS url")
    judged = url_rules.judge(pages, listed)
    assert judged.where("(verdict = 'block') <> (page_id < 5000)").count() == 0
    assert np.bitwise_count(url_rules.bloom_filter(listed)).sum() < 5000 * url_rules.BITS_PER_ADDRESS / 2
