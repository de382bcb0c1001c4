"""Language identification by nearest centroid over n-gram vectors.

A text becomes a vector of its three-byte sequences (letters and single blanks
between them, A-Z in lower case), hashed to a fixed number of buckets, weighted
by TF-IDF and scaled to length one.  Each language has several centroids, found
by clustering, because one language holds several kinds of text.  The language
of the centroid with the highest cosine wins.

A text is rejected when it lies further from every centroid than the training
texts of about its length do: short texts have few n-grams and are always far
away, so each power of two of the length has its own limit.  Powers with few
training texts share one with their neighbours.

Document frequencies are counted over all training rows.  Centroids and limits
are fitted on at most ``SAMPLE_ROWS`` rows of each language, picked by a hash
of their key.  The model is a few arrays whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import unused_name
from tillroll.llm.text import LOWER, byte_class, row_slices, utf8
from tillroll.sources.inputs import read_table

BUCKETS = 4096
CENTROIDS = 4
SAMPLE_ROWS = 2000
#: A text is rejected below this share of the lowest usual cosine of its length.
REJECT_SHARE = 0.25
#: Texts behind each limit, so that no single text sets it.
LIMIT_TEXTS = 100
UNKNOWN = "und"
#: Text counted at once; the arrays for it take some sixty times as much.
SLICE_BYTES = 1 << 20

_LETTER = byte_class((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
_SYMBOL = np.where(_LETTER, LOWER, 0x20).astype(np.uint32)
_MULTIPLIER = np.uint32(2654435761)


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Rows x BUCKETS counts of hashed three-byte sequences of whole texts."""
    data, offsets = utf8(column)
    symbols = _SYMBOL[data]
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != 0x20) | (symbols[:-1] != 0x20)  # runs of other characters count as one blank
    symbols, rows = symbols[kept], rows[kept]
    if len(symbols) < 3:
        return np.zeros((len(column), BUCKETS), np.float32)
    grams = (symbols[:-2] << np.uint32(16)) | (symbols[1:-1] << np.uint32(8)) | symbols[2:]
    buckets = (grams * _MULTIPLIER) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    whole = rows[:-2] == rows[2:]
    cells = rows[:-2][whole] * BUCKETS + buckets[whole]
    return np.bincount(cells, minlength=len(column) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(axis=1) + 1).astype(int)


def cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` unit centroids of unit vectors, by k-means with the cosine."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):  # start each new centroid at the vector furthest from the others
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.vstack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)]))
    return centres


def usual_lowest(cosines: dict[int, list[float]]) -> np.ndarray:
    """Lowest usual cosine by length class, from the cosines of the sampled texts of each.

    From the longest class down, neighbours are taken together until they hold
    ``LIMIT_TEXTS``; the shortest texts are topped up with those next in length.
    Below the shortest sampled class the limit falls with the root of the length,
    as the cosine of short texts does.
    """
    if not cosines:
        return np.zeros(1)
    shortest = min(cosines)
    lowest = np.zeros(max(cosines) + 1)
    longer: list[float] = []
    pool: list[float] = []
    end = len(lowest)
    for size in range(len(lowest) - 1, shortest - 1, -1):
        pool = pool + cosines.get(size, [])
        if len(pool) >= LIMIT_TEXTS or size == shortest:
            lowest[size:end] = np.quantile(pool if len(pool) >= LIMIT_TEXTS else pool + longer, 0.01)
            longer, pool, end = pool, [], size
    lowest[shortest:] = np.minimum.accumulate(lowest[shortest:][::-1])[::-1]  # no limit above that of longer texts
    lowest[:shortest] = lowest[shortest] * 0.5 ** (np.arange(shortest, 0, -1) / 2)
    return lowest


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    lowest: np.ndarray  # usual lowest cosine by length class

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and whether the text is rejected, for each row."""
        counts = ngram_counts(column)
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.ones(len(column), bool)
        cosines = self.vectors(counts) @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
        far = score < REJECT_SHARE * self.lowest[np.minimum(_length_class(counts), len(self.lowest) - 1)]
        ascii_letter = _LETTER & (np.arange(256) < 0x80)
        data, offsets = utf8(column)
        seen = np.concatenate([[0], np.cumsum(ascii_letter[data])])[offsets]
        lettered = np.diff(seen) > 0
        for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
            lettered[i] = any(map(str.isalpha, column[i].as_py() or ""))
        names = [self.languages[b] if has else UNKNOWN for b, has in zip(best, lettered)]
        return names, np.where(lettered, score, 0.0), far | ~lettered


def _frequencies(train: DataFrame) -> tuple[np.ndarray, int]:
    """In how many training texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                seen += (ngram_counts(part.column(0)) > 0).sum(axis=0)
                rows += part.num_rows
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[rows], seen])})

    totals = train.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = dict(totals.collect())
    return np.array([found.get(i, 0) for i in range(BUCKETS)], float), int(found.get(-1, 0))


def fit(train: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from the rows of ``train`` whose language and text are not null.

    With no such row every text is rejected as ``und``.
    """
    rows = train.select(F.col(key).alias("k"), F.col(text).alias("text"), F.col(language).alias("language")).dropna(
        subset=["text", "language"]
    )
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    seen, total = _frequencies(rows)
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + 1
    model = LanguageModel(idf, np.zeros((0, BUCKETS), np.float32), [], np.zeros(1))
    drawn = F.when(F.col("k").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("k"))  # rows without a key are drawn by their text
    share = F.pmod(drawn, F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for name, n in sizes.items():
        wanted = wanted | ((F.col("language") == name) & (share < 0.9 * SAMPLE_ROWS / n))
    sample: dict[str, list[np.ndarray]] = {name: [] for name in sorted(sizes)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                counts = np.minimum(ngram_counts(part.column("text")), 65535).astype("<u2")
                yield pa.RecordBatch.from_pydict(
                    {"language": part.column("language"), "counts": pa.array([c.tobytes() for c in counts], pa.binary())}
                )

    for row in rows.where(wanted).select("language", "text").mapInArrow(vectors, "language string, counts binary").toLocalIterator():
        if len(sample[row["language"]]) < SAMPLE_ROWS:
            sample[row["language"]].append(np.frombuffer(row["counts"], "<u2"))
    lowest: dict[int, list[float]] = {}
    for name, found in sample.items():
        counts = np.array(found, np.float32).reshape(-1, BUCKETS)
        counts = counts[counts.sum(axis=1) > 0]
        if not len(counts):
            continue
        unit = model.vectors(counts)
        centres = cluster(unit, CENTROIDS)
        model.centroids = np.vstack([model.centroids, centres])
        model.languages += [name] * len(centres)
        for size, cosine in zip(_length_class(counts), (unit @ centres.T).max(axis=1)):
            lowest.setdefault(int(size), []).append(float(cosine))
    model.lowest = usual_lowest(lowest)
    return model


def with_language(docs: DataFrame, model: LanguageModel, name: str, text: str = "text") -> DataFrame:
    """Add a column ``name`` with fields lang_pred, score and rejected to every row.

    Null texts and texts without a letter are ``und`` with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of small arrays

    @F.arrow_udf("struct<lang_pred string, score double, rejected boolean>")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(p.column(0)) for p in row_slices(pa.RecordBatch.from_arrays([texts], ["t"]), "t", SLICE_BYTES)]
        return pa.StructArray.from_arrays(
            [pa.array([x for p in parts for x in p[0]], pa.string()), *(pa.array(np.concatenate([p[i] for p in parts])) for i in (1, 2))]
            if parts else [pa.array([], t) for t in (pa.string(), pa.float64(), pa.bool_())],
            ["lang_pred", "score", "rejected"],
        )

    return docs.withColumn(name, predicted(F.col(text)))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add the fields of :func:`with_language` as columns, which replace any of these names."""
    name = unused_name(docs, "found")
    found = with_language(docs, model, name, text)
    return found.withColumns({c: F.col(f"{name}.{c}") for c in ("lang_pred", "score", "rejected")}).drop(name)


def held_out(key: str, parts: int) -> Column:
    """Whether the hash of the key puts a row into the part kept from training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 4))
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
