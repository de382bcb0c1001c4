"""Language-model scores from interpolated modified Kneser-Ney n-grams of order 2 or 3.

Spark counts words, pairs and triples of neighbouring words over all training texts.
Counts lie in sorted arrays of hashes, one set of files per bucket, in a folder that
all machines mount.  Workers map these files into memory and look up whole slices of
text at once, so a worker holds only the pages it touches and the model may be larger
than its memory.  A count file that should be there and is not stops the job.

Pairs, triples and contexts (the two words before a third) of one middle word share
a bucket, so one shuffle counts them all.  Those of a very frequent word are spread
over all buckets, so no bucket holds more than its share; only its contexts are
summed in a second shuffle.

Of a hash, the files keep the place in a table of slots and 32 more bits.  About one
unseen triple in a billion is taken for a seen one.

p(w | t, u) = max(c(t, u, w) - D, 0) / c(t, u) + g(t, u) p(w | u)
p(w | u)    = max(n(u, w) - D, 0) / n(u) + g(u) p(w)
p(w)        = max(n(w) - D, 0) / n + g / (V + 1)

c counts occurrences, n the different words seen before a word or pair.  With order
2 the first line is left out and the second has c in place of n.  D is one of three
discounts for counts of 1, 2 and more, derived from how many counts are 1 to 4
(0.5, 1 and 1.5 where a small corpus lacks one of these counts);
g hands the discounted mass on (Chen and Goodman, 1998).  A text's end is a word
of its own and stands for every word before the first.  Null texts count as empty.  With no
training text every word has the same probability, 1.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.language_id import held_out
from tillroll.llm.storage import mounted_folder
from tillroll.llm.text import LOWER, row_slices, utf8, word_spans
from tillroll.sources.inputs import read_table

END = np.uint64(0)
TOKENS_PER_BUCKET = 4_000_000
SLICE_BYTES = 2 << 20
#: Tokens counted together before they are shuffled.
PART_TOKENS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text closed by END, and n + 1 row offsets.

    A word's hash is a polynomial of its bytes (A-Z in lower case) modulo 2**64.
    """
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[data]] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[starts]
    hashes = np.maximum((hashes ^ (hashes >> np.uint64(31))) * _SPREAD, np.uint64(1))
    rows = first + np.arange(len(first))
    tokens = np.full(rows[-1], END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[rows[1:] - 1] = False
    tokens[inside] = hashes
    return tokens, rows


def _token_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and row offsets of the texts in ``batches``, several slices of text at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def joined() -> tuple[np.ndarray, np.ndarray]:
        lengths = np.concatenate([np.diff(rows) for _, rows in held])
        return np.concatenate([tokens for tokens, _ in held]), np.concatenate([[0], np.cumsum(lengths)])

    for batch in batches:
        for part in row_slices(batch, "text", SLICE_BYTES):
            held.append(token_hashes(part.column(0)))
            if sum(len(tokens) for tokens, _ in held) >= PART_TOKENS:
                yield joined()
                held.clear()
    if held:
        yield joined()


def _before(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the last and the second last token before each one stand; before a text there are only ENDs."""
    last = np.arange(-1, rows[-1] - 1) % max(rows[-1], 1)  # the last token of all is an END
    second = last[last]
    second[rows[:-1]] = last[rows[:-1]]
    return last, second


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in columns that are in order."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changed]))


def _mixed(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes that are as different as the keys."""
    mixed = (keys ^ np.uint64(seed)) * _SPREAD
    return (mixed ^ (mixed >> np.uint64(32))) * _SPREAD


def _triple_hashes(pairs: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(pairs, 2) + earlier.astype(np.uint64), 3)


def _compact(counts: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counts_of(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:5]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discount of a count of 0, 1, 2 and 3 or more."""
    if n.min() == 0:
        return np.array([0.0, 0.5, 1.0, 1.5])  # a small corpus has too few counts to tell
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)])
    return np.concatenate([[0.0], np.clip(found, 0.1, None)])


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated or concurrent attempt leaves one whole file."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}.npy")


def _save_coded(folder: str, name: str, rows: np.ndarray) -> None:
    """Write rows of numbers as the different ones among them and a small code for each row."""
    weights = _BYTE_VALUES[: rows.shape[1]] | np.uint64(1)
    _, first, codes = np.unique(rows.astype(np.uint64) @ weights, return_index=True, return_inverse=True)
    _save(folder, f"{name}-rows", rows[first].astype(np.int64))
    _save(folder, f"{name}-codes", _compact(codes))


def _save_table(folder: str, name: str, hashes: np.ndarray, rows: np.ndarray) -> None:
    """Write a row of numbers for every hash, to be found by the hash."""
    by = np.argsort(hashes)
    hashes = hashes[by]
    bits = max(1, (len(hashes) >> 4).bit_length())  # 8 to 16 hashes a slot
    slots = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    _save(folder, f"{name}-slots", np.concatenate([[0], np.cumsum(slots)]).astype(np.uint32))
    _save(folder, f"{name}-hashes", ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32))
    _save_coded(folder, name, rows[by])


@dataclass
class NgramModel:
    """Where the count files are, and the few numbers that apply to all of them."""

    folder: str
    bits: int  # there are 2 ** bits buckets of words, of pairs and of contexts of triples
    order: int = 2
    first_id: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))  # of each bucket's words
    tokens: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    triple_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    kinds: int = 0  # different pairs
    word_mass: float = 0.0  # discounted from all words
    held: dict[str, frozenset[int]] = field(default_factory=dict)  # buckets that have files, by kind

    def __post_init__(self) -> None:
        self._open: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    @property
    def words(self) -> int:
        return int(self.first_id[-1])

    def array(self, name: str) -> np.ndarray:
        if name not in self._open:
            self._open[name] = np.asarray(np.load(f"{self.folder}/{name}.npy", mmap_mode="r"))
        return self._open[name]

    def _asked(self, kind: str, buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
        """For buckets in order: each one that has files, and where it is asked for."""
        cuts = np.searchsorted(buckets, np.arange((1 << self.bits) + 1))
        for bucket in np.flatnonzero(np.diff(cuts)).tolist():
            if bucket in self.held.get(kind, ()):
                yield bucket, slice(cuts[bucket], cuts[bucket + 1])

    def look_up(self, tokens: np.ndarray, with_stats: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id (-1: unknown) and count of every token, and what is known of its pairs, if asked."""
        keys, back = np.unique(tokens, return_inverse=True)
        ids, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        stats = np.zeros((len(keys) if with_stats else 0, 5), np.int64)
        for bucket, asked in self._asked("words", self._bucket(keys)):
            held = self.array(f"words-{bucket}")
            at = np.minimum(np.searchsorted(held, keys[asked]), len(held) - 1)
            hit = held[at] == keys[asked]
            at, found = at[hit], np.flatnonzero(hit) + asked.start
            ids[found] = self.first_id[bucket] + at
            counts[found] = self.array(f"word_counts-{bucket}")[at]
            if with_stats:
                stats[found] = self.array(f"stats-{bucket}-rows")[self.array(f"stats-{bucket}-codes")[at]]
        return ids[back], counts[back], stats[back] if with_stats else stats

    def _rows(self, kind: str, files: str, buckets: np.ndarray, hashes: np.ndarray, width: int = 1) -> np.ndarray:
        """The numbers stored for every hash; zeros for those without any."""
        out = np.zeros((len(hashes), width), np.int64)
        order = np.argsort((buckets.astype(np.uint64) << np.uint64(64 - self.bits)) | (hashes >> np.uint64(self.bits)))
        hashes = hashes[order]
        for bucket, asked in self._asked(kind, buckets[order]):
            name = f"{files}-{bucket}"
            slots, held = self.array(f"{name}-slots"), self.array(f"{name}-hashes")
            if not len(held):
                continue
            bits = (len(slots) - 1).bit_length() - 1
            slot = (hashes[asked] >> np.uint64(64 - bits)).astype(np.int64)
            wanted = ((hashes[asked] << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
            low, end = slots[slot].astype(np.int64), slots[slot + 1].astype(np.int64)
            high = end
            for _ in range(int((end - low).max()).bit_length()):  # halve all slots at once
                middle = (low + high) >> 1
                less = (low < high) & (held[np.minimum(middle, len(held) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            hit = (low < end) & (held[np.minimum(low, len(held) - 1)] == wanted)
            out[order[asked][hit]] = self.array(f"{name}-rows")[self.array(f"{name}-codes")[low[hit]]]
        return out

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def common(self, counts: np.ndarray) -> np.ndarray:
        """Whether words that occur so often are spread over all buckets."""
        return counts > self.tokens >> (self.bits + 2)

    def dealt(self, keys: np.ndarray) -> np.ndarray:
        """Buckets that spread any keys evenly."""
        return self._bucket(_mixed(keys))

    def pairs(self, before: np.ndarray, ids: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key and bucket of pairs of word ids."""
        keys = _joined(before, ids)
        return keys, self.dealt(np.where(common, keys, before.astype(np.uint64)))

    def _contexts(self, earlier: np.ndarray, before: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Occurrences of two words as a context, and how many triples they begin by count."""
        keys, stats = _joined(earlier, before), np.zeros((len(before), 4), np.int64)
        for files, kind, asked in (("contexts", "pairs", ~common), ("common", "common", common)):
            dealt = self.dealt(keys[asked] if files == "common" else before[asked].astype(np.uint64))
            stats[asked] = self._rows(kind, files, dealt, _mixed(keys[asked], 1), 4)
        return stats

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Token and known-token counts, and both log10 probabilities, of every text."""
        tokens, rows = token_hashes(texts)
        ids, counts, stats = self.look_up(tokens, with_stats=True)
        before, second = _before(rows)
        common = self.common(counts)[before]
        known = np.flatnonzero((ids >= 0) & (ids[before] >= 0))
        keys, buckets = self.pairs(ids[before[known]], ids[known], common[known])
        joint, thrice = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        joint[known] = self._rows("pairs", "pairs", buckets, _mixed(keys, 1))[:, 0]
        if self.order == 3:
            seen = (joint[known] > 0) & (ids[second[known]] >= 0)
            hashes = _triple_hashes(keys[seen], ids[second[known[seen]]])
            thrice[known[seen]] = self._rows("pairs", "triples", buckets[seen], hashes)[:, 0]

        preceded, total = stats[:, 3], max(self.kinds, 1)
        uniform = 1 / (self.words + 1)
        word = (preceded - self.word_discounts[np.minimum(preceded, 3)]) / total
        word += (self.word_mass / total if self.kinds else 1.0) * uniform
        context = stats[before, 4]
        mass = stats[before, :3] @ self.pair_discounts[1:]
        seen = np.maximum(context, 1)
        pair = np.where(context > 0, (joint - self.pair_discounts[np.minimum(joint, 3)] + mass * word) / seen, word)
        likely = pair
        if self.order == 3:
            both = (ids[before] >= 0) & (ids[second] >= 0)
            contexts = np.zeros((len(ids), 4), np.int64)
            contexts[both] = self._contexts(ids[second][both], ids[before][both], common[both])
            mass = contexts[:, 1:] @ self.triple_discounts[1:]
            triple = (thrice - self.triple_discounts[np.minimum(thrice, 3)] + mass * pair) / np.maximum(contexts[:, 0], 1)
            likely = np.where(contexts[:, 0] > 0, triple, pair)
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))
        return {
            "n_tokens": np.diff(rows),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), rows[:-1]),
            "base_score": np.add.reduceat(base, rows[:-1]),
            "score": np.add.reduceat(np.log10(likely), rows[:-1]),
        }


def _squeezed(numbers: np.ndarray) -> bytes:
    """Compressed bytes of numbers: first the lowest byte of each, then the next ones, of which most are alike."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def _restored(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _packed(bucket: np.ndarray, keys: np.ndarray, *columns: np.ndarray) -> list[dict]:
    """One row per bucket (given in order) with its keys, in order within the bucket, and the columns beside them."""
    cuts = np.concatenate([_runs(bucket), [len(bucket)]]) if len(bucket) else [0]
    keys, values = keys.astype(np.uint64), np.stack(columns).astype(np.uint32)
    return [
        {"bucket": int(bucket[a]), "keys": _squeezed(np.diff(keys[a:b], prepend=np.uint64(0))), "numbers": _squeezed(values[:, a:b].reshape(-1))}
        for a, b in zip(cuts, cuts[1:])
    ]


def _unpacked(table: pa.Table, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and columns of all rows of a bucket."""
    keys = [np.cumsum(_restored(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    values = [_restored(v, np.uint32).reshape(columns, -1) for v in table.column("numbers").to_pylist()]
    return np.concatenate(keys), np.concatenate(values, axis=1).astype(np.int64)


_PACKED = pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("numbers", pa.binary())])


def fit(train: DataFrame, text: str = "text", folder: str | None = None, order: int = 2) -> NgramModel:
    """Count all texts of ``train``; the files go to ``folder`` or the session's checkpoint folder."""
    if order not in (2, 3):
        raise ValueError("the order must be 2 or 3")
    texts = train.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, (size // (6 * TOKENS_PER_BUCKET)).bit_length())
    model = NgramModel(mounted_folder(train.sparkSession, "word-counts", folder), bits, order)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _token_parts(batches):
            keys, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_pylist(_packed(model._bucket(keys), keys, counts), _PACKED)

    def keep_words(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        keys, (counts,) = _unpacked(table, 1)
        keys, counts = _totals(keys, counts)
        _save(model.folder, f"words-{bucket}", keys)
        _save(model.folder, f"word_counts-{bucket}", _compact(counts))
        return pa.table({"bucket": [bucket], "words": [len(keys)], "tokens": [int(counts.sum())]})

    packed = "bucket long, keys binary, numbers binary"
    kept = texts.mapInArrow(words, packed).groupBy("bucket").applyInArrow(keep_words, "bucket long, words long, tokens long")
    sizes = np.zeros(1 << bits, np.int64)
    for row in kept.collect():  # one row per bucket
        sizes[row["bucket"]] = row["words"]
        model.tokens += row["tokens"]
    model.first_id = np.concatenate([[0], np.cumsum(sizes)])
    model.held["words"] = frozenset(np.flatnonzero(sizes).tolist())

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, rows in _token_parts(batches):
            ids, counts, _ = model.look_up(tokens)
            before, second = _before(rows)
            common = model.common(counts)[before]
            keys, buckets = model.pairs(ids[before], ids, common)
            earlier = ids[second] if order == 3 else np.zeros_like(ids)
            by = np.lexsort((earlier, keys, buckets))
            keys, buckets, earlier, common = keys[by], buckets[by], earlier[by], common[by]
            first = _runs(keys, earlier)
            times = np.diff(np.concatenate([first, [len(keys)]]))
            yield pa.RecordBatch.from_pylist(_packed(buckets[first], keys[first], earlier[first], times, common[first]), _PACKED)

    def context_stats(contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Different contexts, and for each its occurrences and how many triples it begins by count."""
        found, owner = np.unique(contexts, return_inverse=True)
        stats = np.bincount(4 * owner + np.minimum(counts, 3), minlength=4 * len(found)).reshape(-1, 4)
        stats[:, 0] = np.bincount(owner, weights=counts, minlength=len(found))
        return found, stats

    def keep_pairs(table: pa.Table) -> pa.Table:
        """Store a bucket's counts; pass on, for each word, how many pairs it begins (by count) and ends, and their sum."""
        bucket = table.column("bucket")[0].as_py()
        keys, (earlier, counts, common) = _unpacked(table, 3)
        by = np.lexsort((earlier, keys))
        keys, earlier, counts, common = keys[by], earlier[by], counts[by], common[by] > 0
        first = _runs(keys, earlier)
        keys, earlier, counts, common = keys[first], earlier[first], np.add.reduceat(counts, first), common[first]
        passed = []
        if order == 3:
            _save_table(model.folder, f"triples-{bucket}", _triple_hashes(keys, earlier), counts[:, None])
            contexts = _joined(earlier, keys >> np.uint64(32))
            found, stats = context_stats(contexts[~common], counts[~common])
            _save_table(model.folder, f"contexts-{bucket}", _mixed(found, 1), stats)
            found, stats = context_stats(contexts[common], counts[common])
            dealt = model.dealt(found)
            by = np.argsort(dealt, kind="stable")
            passed = _packed(dealt[by] + (1 << bits), found[by], *stats[by].T)
            passed.append({"bucket": -2, "keys": _counts_of(counts).tobytes(), "numbers": b""})
            begins = _runs(keys)
            keys, counts = keys[begins], np.diff(np.concatenate([begins, [len(keys)]]))
        _save_table(model.folder, f"pairs-{bucket}", _mixed(keys, 1), counts[:, None])
        begun, ended = 5 * (keys >> np.uint64(32)).astype(np.int64), 5 * (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        one = np.ones_like(counts)
        cells, n = _totals(np.concatenate([begun + np.minimum(counts, 3) - 1, ended + 3, begun + 4]), np.concatenate([one, one, counts]))
        passed += _packed(np.searchsorted(model.first_id, cells // 5, side="right") - 1, cells, n)
        passed.append({"bucket": -1, "keys": _counts_of(counts).tobytes(), "numbers": np.array([bucket]).tobytes()})
        return pa.Table.from_pylist(passed, _PACKED)

    def keep_stats(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            tallies, buckets = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("keys", "numbers"))
            return pa.table({"bucket": [bucket], "n": [[*tallies.reshape(-1, 4).sum(axis=0).tolist(), *buckets.tolist()]]})
        if bucket >= 1 << bits:
            keys, found = _unpacked(table, 4)
            by = np.argsort(keys)
            first = _runs(keys[by])
            _save_table(model.folder, f"common-{bucket - (1 << bits)}", _mixed(keys[by][first], 1), np.add.reduceat(found.T[by], first))
            return pa.table({"bucket": [bucket], "n": [[0] * 6]})
        cells, (n,) = _unpacked(table, 1)
        stats = np.zeros((sizes[bucket], 5), np.int64)
        np.add.at(stats.reshape(-1), cells.astype(np.int64) - 5 * model.first_id[bucket], n)
        _save_coded(model.folder, f"stats-{bucket}", stats)
        preceded = stats[:, 3]
        return pa.table({"bucket": [bucket], "n": [[*_counts_of(preceded).tolist(), int((preceded > 2).sum()), int(preceded.sum())]]})

    counted = texts.mapInArrow(pairs, packed).groupBy("bucket").applyInArrow(keep_pairs, packed)
    tallies = counted.groupBy("bucket").applyInArrow(keep_stats, "bucket long, n array<long>").collect()  # one row per bucket
    if tallies:
        words_n = np.sum([r["n"] for r in tallies if r["bucket"] >= 0], axis=0)
        pairs_n = next(r["n"] for r in tallies if r["bucket"] == -1)
        model.pair_discounts = _discounts(np.array(pairs_n[:4]))
        model.held["pairs"] = frozenset(pairs_n[4:])
        model.held["common"] = frozenset(r["bucket"] - (1 << bits) for r in tallies if r["bucket"] >= 1 << bits)
        if order == 3:
            model.triple_discounts = _discounts(np.array(next(r["n"] for r in tallies if r["bucket"] == -2)))
        model.word_discounts = _discounts(words_n[:4])
        model.word_mass = float(model.word_discounts[1:] @ words_n[[0, 1, 4]])
        model.kinds = int(words_n[5])
    return model


def score(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) to every row.

    The perplexity of a row is 10 ** (-score / n_tokens).
    """
    kinds = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}

    @F.arrow_udf("struct<" + ", ".join(f"{c} {t}" for c, t in kinds.items()) + ">")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["t"])
        parts = [model.score(p.column(0)) for p in row_slices(batch, "t", SLICE_BYTES)]
        empty = {"long": np.zeros(0, np.int64), "double": np.zeros(0)}
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[c] for p in parts] or [empty[t]])) for c, t in kinds.items()], list(kinds)
        )

    found = docs.withColumn("_found", scored(F.col(text)))
    return found.withColumns({c: F.col(f"_found.{c}") for c in kinds}).drop("_found")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 7))
    model = fit(docs.where(~F.col("held_out")), order=3)
    scored = score(docs.select("doc_id", "held_out", "text"), model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
