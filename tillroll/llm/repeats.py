"""Repeated passages: every byte that lies in a string of 200 bytes occurring twice or more in a table's texts.

A suffix array lists places of a text in the order of what follows them, so
that places followed by the same bytes stand together.  Here two places matter
only if ``length`` bytes agree, so the order is that of fingerprints.

**Sampled suffixes.**  Of the pieces of ``CORE`` bytes inside a window of
``length`` bytes, the one with the smallest hash is the window's core.  Equal
windows have equal cores at the same place, and neighbouring windows mostly
share theirs, so a text becomes a short list of runs: consecutive windows with
one core.  Only these are sorted.

**Index family.**  Runs are compared within the task that samples them, and one
run of each core then with those of other tasks, dealt out by core.  Every batch that reaches a
task is sorted into an array of its own and merge-scanned against the arrays
already there, the levels.  Levels of like size are merged, so there are only
about log(n) of them.  Equal entries are folded, so a passage with any number
of copies stays one entry.

**Exact borders.**  A run found whole in another place is repeated throughout.
Where only the core is repeated, the run's windows go through an index family
one by one.  Matches never cross texts, and a text may match itself.

Null, empty and short texts have nothing to remove.  Copies of a text match each
other, so all of it goes from each copy.  Rows are told apart by their text
alone: repeated or null keys do no harm.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.text import utf8
from tillroll.sources.inputs import read_table

#: Bytes that must be repeated.
LENGTH = 200
#: Bytes of a core.
CORE = 51
#: Runs with one core above which their windows are dealt by content instead.
CROWDED = 50_000
#: Bytes that are fingerprinted at once; longer texts are cut into overlapping parts.
PART_BYTES = 1 << 18

_MASK = (1 << 64) - 1
_PLACE = np.uint64((1 << 20) - 1)  # a place within a part fits these bits


class Fingerprints:
    """Hashes of any stretch of a byte buffer in constant time, from running sums of a polynomial."""

    def __init__(self, base: int, seed: int):
        size = PART_BYTES + LENGTH * 4
        self.values = np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)
        self.powers, self.inverse = (self._powers(b, size) for b in (base, pow(base, -1, 1 << 64)))

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        powers = np.ones(size, np.uint64)
        powers[1:] = base & _MASK
        return np.cumprod(powers)

    def sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (sums[end] - sums[start]) * self.inverse[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)


FIRST, SECOND = Fingerprints(0x9E3779B97F4A7C15, 1), Fingerprints(0xC2B2AE3D27D4EB4D, 2)


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The batch's texts in parts of bounded size: bytes, offsets, the row of each text, and the part's place in it."""
    data, offsets = utf8(batch.column("text"))
    row = 0
    while row < batch.num_rows:
        if offsets[row + 1] - offsets[row] > PART_BYTES:
            for start in range(offsets[row], offsets[row + 1] - length + 1, PART_BYTES - length + 1):
                end = min(start + PART_BYTES, offsets[row + 1])
                yield data[start:end], np.array([0, end - start]), np.array([row]), np.array([start - offsets[row]])
            row += 1
            continue
        end = int(np.searchsorted(offsets, offsets[row] + PART_BYTES, side="right")) - 1
        rows = np.arange(row, end)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], rows, np.zeros(len(rows), np.int64)
        row = end


def sampled_runs(data: np.ndarray, offsets: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a core: text, first window, number of windows, hash of the core, hash of the run."""
    windows = len(data) - length + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = FIRST.sums(data)
    at = np.arange(len(data) - core + 1)
    hashes = FIRST.of(sums, at, at + core)
    least = hashes & ~_PLACE | at.astype(np.uint64)  # of equal hashes, the first counts
    span, width = 1, length - core + 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:windows], least[width - span :][:windows])

    text = np.searchsorted(offsets, at[:windows], side="right") - 1
    inside = np.flatnonzero(at[:windows] + length <= offsets[text + 1])
    place, text = (least[inside] & _PLACE).astype(np.int64), text[inside]
    first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    count = np.diff(first, append=len(inside))
    start = inside[first]
    whole = FIRST.of(sums, start, start + count - 1 + length) ^ (place[first] - start).astype(np.uint64)
    return text[first], start - offsets[text[first]], count, hashes[place[first]].view(np.int64), whole.view(np.int64)


class IndexFamily:
    """Sorted arrays of growing size that tell which of the rows added have a key that another row has too."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, pa.Table]] = []  # keys, whether reported, rows

    def _take_in(self, keys: np.ndarray, rows: pa.Table) -> tuple[pa.Table, pa.Table, list[pa.Table]]:
        """Take in a batch; returns its rows of keys held already, the first rows of keys that it
        repeats itself, and earlier rows that are first repeated now."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        same = ~first
        same[:-1] |= ~first[1:]
        earlier = []
        for level, reported, held in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            hit = level[at] == keys
            same |= hit
            first &= ~hit
            now = np.unique(at[hit])
            now = now[~reported[now]]
            reported[now] = True
            earlier.append(held.take(pa.array(now)))
        if first.any():
            self.levels.append((keys[first], same[first], rows.take(pa.array(order[first]))))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, seen_a, rows_a), (b, seen_b, rows_b) = self.levels[-2:]
            joined = np.concatenate([a, b])
            by = np.argsort(joined, kind="stable")
            merged = pa.concat_tables([rows_a, rows_b]).take(pa.array(by)).combine_chunks()
            self.levels[-2:] = [(joined[by], np.concatenate([seen_a, seen_b])[by], merged)]
        return rows.take(pa.array(order[same & ~first])), rows.take(pa.array(order[same & first])), earlier

    def add(self, keys: np.ndarray, rows: pa.Table) -> list[pa.Table]:
        """Take in a batch; returns its repeated rows, and earlier rows that are first repeated now."""
        further, first, earlier = self._take_in(keys, rows)
        return [*earlier, first, further]

    def fold(self, keys: np.ndarray, rows: pa.Table) -> pa.Table:
        """Take in a batch; returns only its rows of keys that an earlier row has."""
        return self._take_in(keys, rows)[0]

    def firsts(self) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """The first row of every key, and whether others followed."""
        for _, repeated, rows in self.levels:
            yield repeated, rows


RUN = "doc binary, start long, count long, core long, whole long, seat int"
#: Seats of a run in the task that sampled it: after another run with its core, alone with it, or the first of several.
FURTHER, ALONE, FIRST_OF_MANY = range(3)


def text_runs(texts: DataFrame, length: int, core: int) -> DataFrame:
    """The sampled runs of every text of ``texts`` (doc, text), with their seat in the task.

    Only one run of each core needs to meet those of other tasks, so a passage
    that stands in very many texts never piles up in one of them.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for data, offsets, rows, places in _parts(batch, length):
            text, start, *rest = sampled_runs(data, offsets, length, core)
            docs = batch.column("doc").take(pa.array(rows[text]))
            yield pa.RecordBatch.from_arrays([docs, *map(pa.array, (start + places[text], *rest))], ["doc", "start", "count", "core", "whole"])

    def seated(rows: pa.Table, seats: np.ndarray) -> list[pa.RecordBatch]:
        return rows.append_column("seat", pa.array(seats.astype(np.int32))).combine_chunks().to_batches()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = IndexFamily()
        for batch in batches:
            if found := list(runs(batch)):
                rows = pa.Table.from_batches(found).combine_chunks()
                further = family.fold(rows.column("core").to_numpy(), rows)
                yield from seated(further, np.full(further.num_rows, FURTHER))
        for repeated, rows in family.firsts():
            yield from seated(rows, np.where(repeated, FIRST_OF_MANY, ALONE))

    return texts.mapInArrow(sample, RUN)


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    family = IndexFamily()
    for batch in batches:
        for found in family.add(batch.column("core").to_numpy(), pa.Table.from_batches([batch])):
            yield from found.to_batches()


WINDOWS = "doc binary, start long, one double, two double"


def _run_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of runs (doc, start, count, part: their bytes) with two hashes that doubles hold exactly."""
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            rows = batch.slice(i, 256)
            counts, starts = (rows.column(c).to_numpy() for c in ("count", "start"))
            data = np.frombuffer(b"".join(rows.column("part").to_pylist()), np.uint8)
            run = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
            sizes = counts + length - 1
            at = (np.cumsum(sizes) - sizes)[run] + within
            hashes = [(f.of(f.sums(data), at, at + length) >> np.uint64(11)).astype(float) for f in (FIRST, SECOND)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc").take(pa.array(run)), *map(pa.array, (starts[run] + within, *hashes))], ["doc", "start", "one", "two"]
            )


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows as stretches (doc, start, count) of consecutive ones."""
    family = IndexFamily()
    for batch in batches:
        pair = batch.column("one").to_numpy() + 1j * batch.column("two").to_numpy()  # numpy sorts complex numbers as pairs
        rows = pa.Table.from_batches([batch.select(["doc", "start"])])
        for found in family.add(pair, rows):
            found = found.sort_by([("doc", "ascending"), ("start", "ascending")]).combine_chunks()
            if not found.num_rows:
                continue
            start, doc = found.column("start").to_numpy(), found.column("doc").combine_chunks()
            other = np.ones(len(start), bool)
            other[1:] = np.diff(start) != 1
            other[1:] |= pa.compute.not_equal(doc[1:], doc[:-1]).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(other)
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(first)), pa.array(start[first]), pa.array(np.diff(first, append=len(start)))], ["doc", "start", "count"])


def repeated_stretches(texts: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """(doc, start, count): windows of ``length`` bytes that start somewhere else too, as stretches of consecutive ones.

    ``texts`` has the columns doc, a digest of the text, and text.  Stretches may overlap.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = stored(text_runs(texts, length, core), "sampled-runs")
    met = sampled.where(F.col("seat") != FURTHER).repartition(parts, "core").mapInArrow(_repeated_runs, RUN)
    runs = stored(sampled.where(F.col("seat") != ALONE).unionByName(met.where(F.col("seat") == ALONE)).drop("seat"), "repeated-runs")
    distinct = stored(
        runs.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "count")).alias("one")), "distinct-runs"
    )
    certain = runs.join(distinct.where("copies > 1").select("core", "whole"), ["core", "whole"], "left_semi").select("doc", "start", "count")

    unsure = distinct.groupBy("core").agg(F.count("*").alias("runs"), F.min("copies").alias("least")).where("runs > 1 and least = 1")
    asked = distinct.join(unsure.select("core", "runs"), "core").select("core", "runs", "one.*")
    part = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("count").cast("int") + length - 1)
    cut = stored(texts.join(asked, "doc").select("core", "runs", "doc", "start", "count", part.alias("part")), "run-bytes")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _run_windows(batches, length)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repeated_windows(_run_windows(batches, length))

    few = cut.where(F.col("runs") <= CROWDED).repartition(parts, "core").mapInArrow(repeated, "doc binary, start long, count long")
    many = cut.where(F.col("runs") > CROWDED).mapInArrow(windows, WINDOWS).repartition(parts, "one")
    return certain.unionByName(few).unionByName(many.mapInArrow(_repeated_windows, "doc binary, start long, count long"))


def without_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, core: int = CORE) -> DataFrame:
    """``docs`` with a column ``unrepeated``: kept (the remaining bytes) and removed (spans of bytes, end exclusive).

    A cut may fall inside a character, so what is kept is binary.
    """

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: long, end: long>>>")
    def cut(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        found = []
        for value, spans in zip(texts, stretches):
            value, kept, removed, end = value.as_py() or b"", [], [], 0
            for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                if removed and span["start"] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], span["end"])
                else:
                    removed.append(span)
            for span in removed:
                kept.append(value[end : span["start"]])
                end = span["end"]
            found.append({"kept": b"".join([*kept, value[end:]]), "removed": removed})
        return pa.array(found, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    digest = F.unhex(F.md5(F.col(text).cast("binary")))
    stretches = repeated_stretches(docs.select(digest.alias("doc"), F.col(text).alias("text")).where(F.octet_length("text") >= length), length, core)
    spans = stretches.distinct().groupBy(F.col("doc").alias("_digest")).agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("count") - 1 + length).alias("end"))).alias("_stretches")
    )
    joined = docs.withColumn("_digest", digest).join(spans, "_digest", "left")
    return joined.select(*[docs[c] for c in docs.columns if c != "unrepeated"], cut(F.col(text).cast("binary"), "_stretches").alias("unrepeated"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document of the folder's ``documents`` table."""
    found = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.col("unrepeated.removed")
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"), F.sha2(F.col("unrepeated.kept"), 256).alias("kept_sha256"),
    )
