"""Exact byte-pair encoding and decoding of whole texts by dynamic programming.

The encoding of every prefix of a word ends in exactly one token.  The encoder
walks the word once through a suffix automaton of all tokens, which reports
the tokens that end at each position.  The last token of a prefix is the one that
may follow the last token of the prefix before it; following these back from
the end gives the ids.  No merge is ever replayed, and a word of any length
costs time in proportion to its length.

Two tokens may stand side by side if no merge across their border would have
happened while both were still being built (see ``_Merges.compatible``).

Texts are cut into words by the tokenizer file's own splitting rule.  Ids of
short stretches are remembered per worker, up to a fixed number.

Null texts count as empty and have no ids.  Strings of special tokens inside a
text become their ids, as in the tokenizers library with its default settings.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from tillroll.sources.inputs import read_table

TOKENIZER = "byte_bpe_50k.json"

#: Stretches whose ids a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 600_000, 64

#: White space as the splitting rule sees it, and common letters.
_WHITE = r"\t-\r \x85\xa0  -     　"
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɏ"
#: Stretches between places that no token spans, whatever stands on either side:
#: from letters to an ASCII character that is none, and from other characters to white space.
_STRETCH = re.compile(rf" ?[{_LETTERS}]+(?=[\x00-@\[-`{{-\x7f]|\Z)|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_PLAIN = re.compile(" ?[A-Za-z]+")


class _Merges:
    """What the merge list says about tokens: when each is built, and from which two."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces that lie at the token's left (0) or right (1) border while it
        is built, smallest first, each with the rank of the merge that ends it."""
        if (token, side) not in self.edges:
            found, piece, end = [], token, inf
            while True:
                found.append((piece, end))
                if piece not in self.parts:
                    break
                end = self.rank[self.parts[piece]]
                piece = self.parts[piece][side]
            self.edges[token, side] = found[::-1]
        return self.edges[token, side]

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` followed by ``right`` is how their joint string is encoded.

        Follows the two pieces at the border through time.  A merge of both
        comes first if its rank is lower than that of the merge which ends
        either piece; of equal merges the one further left is done first.
        """
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_end), (y, y_end) = a[i], b[j]
            across = self.rank.get((x, y), inf)
            if across < x_end and across <= y_end and across < inf:
                return False
            if x_end == y_end == inf:
                return True
            if x_end <= y_end:
                i += 1
            else:
                j += 1


class _Remembered(dict):
    """Results of a function by argument; starts anew when it holds too many."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one tokenizer file of the byte-level kind."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        merges = _Merges([tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self._split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._ids = {t: i for t, i in model["vocab"].items() if t not in self._special}
        self._tokens = {i: t for t, i in self._ids.items()}
        self._starts = {t[:n] for t in self._ids for n in range(len(t) + 1)}
        self._steps = _Remembered(self._step)
        self._follows = _Remembered(lambda pair: pair[0] < 0 or merges.compatible(*map(self._tokens.get, pair)))
        self._known = _Remembered(self._stretch)

        letters = {chr(b): b for b in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
        others = [b for b in range(256) if b not in letters.values()]
        letters |= {chr(256 + i): b for i, b in enumerate(others)}  # how byte-level vocabularies print bytes
        self._bytes = {i: bytes(letters[c] for c in t) for t, i in self._ids.items()}
        self._bytes |= {i: t.encode() for t, i in self._special.items()}

    def _step(self, seen: str) -> tuple[str, list[tuple[int, int]]]:
        """State of the suffix automaton after ``seen``: its longest ending that
        begins some token, and length and id of every token it ends in, longest first."""
        while seen not in self._starts:
            seen = seen[1:]
        return seen, [(len(seen) - i, self._ids[seen[i:]]) for i in range(len(seen)) if seen[i:] in self._ids]

    def _word(self, word: str) -> list[int]:
        last = [0] * len(word) + [-1]  # of the prefix up to each character; at -1, of the empty one
        steps, follows, state = self._steps, self._follows, ""
        for end, character in enumerate(word):
            state, tokens = steps[state + character]
            for length, token in tokens:
                if follows[last[end - length], token]:
                    last[end] = token
                    break
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(last[at])
            at -= len(self._tokens[last[at]])
        return ids[::-1]

    def _stretch(self, stretch: str) -> bytes:
        if _PLAIN.fullmatch(stretch):
            ids = self._word(stretch.replace(" ", "\u0120"))  # how the vocabulary prints a blank
        else:
            ids = [i for word, _ in self._split(stretch) for i in self._word(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, packed as little-endian unsigned 32-bit numbers."""
        out = []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self._special:
                out.append(self._special[part].to_bytes(4, "little"))
            else:
                out += map(self._known.__getitem__, _STRETCH.findall(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer file's encoder, built once per worker."""
    return ByteBpe(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Add binary column ``name``: the ids of column ``text``, 4 bytes each (little-endian, unsigned)."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        return pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))

    return docs.withColumn(name, ids(F.col(text)))


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add string column ``name``: the text of the packed ids in column ``ids`` (null: empty)."""

    kept = docs.drop(name)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            found = pa.array((bpe.decode(p.as_py() or b"") for p in batch.column(ids)), pa.string(), size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return kept.mapInArrow(texts, StructType([*kept.schema, StructField(name, StringType())]))


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` as :func:`encode` and ``decoded`` as :func:`decode` do, with one encoder a worker."""

    @F.arrow_udf("struct<token_ids binary, decoded string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        ids = pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))
        decoded = pa.array((bpe.decode(i.as_py()) for i in ids), pa.string(), size=len(ids))
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    found = docs.withColumn("_found", both(F.col(text)))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("token_ids", "decoded")}).drop("_found")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of every document's ids, and digest of the text they decode to.

    The tokenizer file is looked for in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
