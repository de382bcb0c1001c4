"""Documents that the stages of the corpus pipeline keep."""

import corpus_pipeline
from tillroll.llm import length_buckets, personal_data, url_rules


def test_rows_that_share_an_id_are_kept_apart(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (4, "d"), (4, "d"), (None, "a"), (None, "c")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == [(1, texts["a"]), (2, texts["b"]), (4, texts["c"]), (4, texts["d"])]


def test_all_stages_take_odd_rows_and_extra_columns(spark):
    # the addresses and numbers are made up for the test
    plain = "the shop sends a parcel to every customer in the town and the customer writes to {} about it on day {}"
    texts = [plain.format(f"name{i}@example.com", " ".join(f"w{i}x{j}" for j in range(30))) for i in range(12)]
    rows = [(i, t, "en", "web", len(t or ""), "b", 0.5, True, "v", 7, 1) for i, t in enumerate([*texts, None, "", "12 34"])]
    rows.append((3, " ".join(f"another word{j} for shared ids" for j in range(20)), None, None, None, None, None, None, None, None, None))
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(
        rows, f"{columns}, base string, score double, rejected boolean, verdict string, batch int, row int"
    )
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            columns, given = given.columns, stage(spark, given, "")
            assert given.columns == columns, name
        kept = given.collect()
        packed = corpus_pipeline.pack_into_batches(spark, given, "").collect()
        assert sorted(r["doc_id"] for r in packed) == sorted(r["doc_id"] for r in kept)
        assert all("@" not in r["text"] for r in kept)
        assert all((r["base"], r["score"], r["verdict"], r["batch"], r["row"]) == ("b", 0.5, "v", 7, 1) for r in kept if r["lang"])
    assert not kept


def test_added_columns_replace_those_of_the_same_name(spark):
    pages = spark.createDataFrame([("http://a.net/es/x", "old", "old")], "url string, verdict string, rule string")
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    (judged,) = url_rules.judge(pages, rules).collect()
    assert (judged["rule"], judged["verdict"]) == ("net/es/", "block")
    docs = spark.createDataFrame([(1, 5, "old")], "doc_id long, n int, batch string")
    assert length_buckets.pack(docs, "n", "doc_id").collect() == [(1, 5, 8, 0, 0)]


def test_no_span_is_added_inside_a_long_base_span():
    class Tagger:
        """Finds a phone number at one place, whatever the text."""

        def spans(self, windows):
            return [[("phone", 4, 16)] for _ in windows]

    text = "a.b-555-1234-99-1.1.1.1-2.2.2.2-3.3.3.3-4.4.4.4-5.5.5.5-6.6.6.6-7.7.7.7-8.8.8.8-9.9.9.9@example.com"  # made up
    base = [("email", 0, len(text)), *(("ip", i, i + 1) for i in range(5, 16))]
    assert personal_data.added_spans([text], [base], Tagger()) == [[]]
