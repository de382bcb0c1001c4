"""Token counts of whole texts that follow edits without encoding the text again.

A text is cut into leaves of some hundred characters at places that no token
spans, whatever stands on either side: where white space follows another
character.  A segment tree over the leaves holds the characters and tokens below
each node.  An edit descends to the leaves it touches, takes in the neighbours
that its border could join, encodes only those, and updates the sums above them.
The total is the same as for the edited text encoded anew.

The leaves are a column of their own: :func:`count_leaves` adds it once, a table
keeps it beside the text, and :func:`edit_counted` takes such a table with new
edits and returns the edited texts with their leaves, ready for the next edits.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.personal_data import base_spans
from tillroll.llm.storage import unused_name
from tillroll.sources.inputs import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 512

#: How the vocabulary's texts are split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \t\r\n])")


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> Callable[[str], int]:
    """Function from a text to its number of tokens, for one file of token ranks."""
    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


class CountedText:
    """A text with its token count, kept in step with edits.

    ``leaves`` are the (characters, tokens) of the pieces of a text counted
    before; without them the whole text is encoded.
    """

    def __init__(self, text: str, count: Callable[[str], int], leaves: list[tuple[int, int]] | None = None) -> None:
        self._count = count
        self.encoded_chars = 0
        if leaves is None:
            self._build(self._leaves(text))
        else:
            ends = list(accumulate(chars for chars, _ in leaves))
            if (ends[-1] if ends else 0) != len(text):
                raise ValueError("the leaves belong to another text")
            self._build([(text[end - chars : end], tokens) for end, (chars, tokens) in zip(ends, leaves)])

    def _leaves(self, text: str) -> list[tuple[str, int]]:
        """Pieces of at least LEAF_CHARS characters (but for the last), with their tokens."""
        pieces, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + LEAF_CHARS)
            end = cut.start() if cut else len(text)
            pieces.append(text[at:end])
            at = end
        self.encoded_chars += len(text)
        return [(piece, self._count(piece)) for piece in pieces]

    def _build(self, leaves: list[tuple[str, int]]) -> None:
        """Leaf i is node size + i; node n holds the sums of nodes 2n and 2n + 1."""
        self._size = 1 << max(0, len(leaves) - 1).bit_length()
        self._pieces = [[leaf] for leaf in leaves] + [[] for _ in range(self._size - len(leaves))]
        self._chars = [0] * self._size + [len(text) for text, _ in leaves] + [0] * (self._size - len(leaves))
        self._tokens = [0] * self._size + [tokens for _, tokens in leaves] + [0] * (self._size - len(leaves))
        for node in range(self._size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
        self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last leaf if none does."""
        node, start = 1, 0
        position = min(position, self._chars[1] - 1)
        while node < self._size:
            node *= 2
            if position - start >= self._chars[node]:
                start += self._chars[node]
                node += 1
        return node - self._size, start

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(text for leaf in self._pieces for text, _ in leaf)

    @property
    def leaves(self) -> list[tuple[int, int]]:
        return [(len(text), tokens) for leaf in self._pieces for text, tokens in leaf]

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters start to end (exclusive)."""
        if not self._chars[1]:
            self._build(self._leaves(new))
            return
        first, at = self._leaf_at(max(0, start - 1))  # the character before may join the new text
        last, _ = self._leaf_at(end)  # and so may the one after
        old = "".join(text for leaf in self._pieces[first : last + 1] for text, _ in leaf)
        changed = old[: start - at] + new + old[end - at :]
        leaves, places = self._leaves(changed), last + 1 - first
        for i in range(places):
            part = leaves[len(leaves) * i // places : len(leaves) * (i + 1) // places]
            self._pieces[first + i] = part
            self._chars[self._size + first + i] = sum(len(text) for text, _ in part)
            self._tokens[self._size + first + i] = sum(tokens for _, tokens in part)
        low, high = (self._size + first) // 2, (self._size + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


LEAVES = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
COUNTS = ["n_tokens", "n_edits", "n_tokens_edited", "chars_encoded_again"]


def _leaf_rows(tree: CountedText) -> list[dict[str, int]]:
    return [{"chars": chars, "tokens": tokens} for chars, tokens in tree.leaves]


def count_leaves(docs: DataFrame, vocabulary: str, text: str = "text", leaves: str = "leaves") -> DataFrame:
    """Add the leaves of every text, an array of (chars, tokens); a null text has none."""

    @F.arrow_udf("array<struct<chars int, tokens int>>")
    def counted(texts: pa.Array) -> pa.Array:
        count = counter(vocabulary)
        return pa.array([_leaf_rows(CountedText(value.as_py() or "", count)) for value in texts], LEAVES)

    return docs.withColumn(leaves, counted(F.col(text)))


def edit_counted(docs: DataFrame, vocabulary: str, text: str = "text", leaves: str = "leaves", edits: str = "edits") -> DataFrame:
    """Apply ``edits`` to texts whose leaves are known; text and leaves become those of the edited text.

    Adds ``n_tokens`` and ``n_tokens_edited``, the counts before and after,
    ``n_edits``, and ``chars_encoded_again``.  ``edits`` is an array of (start,
    end, new) structs in code points of the text, end exclusive, which may come
    in any order but must not overlap; it may be null or empty.  Null texts
    count as empty, and become so.  Where the leaves are null the text is
    encoded first.  Leaves of another text raise an error.
    """

    @F.arrow_udf("struct<text string, leaves array<struct<chars int, tokens int>>, " + ", ".join(f"{name} long" for name in COUNTS) + ">")
    def edited(texts: pa.Array, known: pa.Array, changes: pa.Array) -> pa.Array:
        count = counter(vocabulary)
        new_texts, new_leaves, counts = [], [], []
        for value, stored, change in zip(texts, known, changes):
            pieces = [(leaf["chars"], leaf["tokens"]) for leaf in stored.as_py()] if stored.is_valid else None
            tree = CountedText(value.as_py() or "", count, pieces)
            before, read = tree.tokens, tree.encoded_chars
            wanted = change.as_py() or []
            for edit in sorted(wanted, key=lambda e: (e["start"], e["end"]), reverse=True):
                tree.replace(edit["start"], edit["end"], edit["new"] or "")
            new_texts.append(tree.text)
            new_leaves.append(_leaf_rows(tree))
            counts.append((before, len(wanted), tree.tokens, tree.encoded_chars - read))
        columns = zip(*counts) if counts else [[]] * len(COUNTS)
        return pa.StructArray.from_arrays(
            [pa.array(new_texts, pa.string()), pa.array(new_leaves, LEAVES), *[pa.array(c, pa.int64()) for c in columns]], ["text", "leaves", *COUNTS]
        )

    name = unused_name(docs, "edited")
    found = docs.withColumn(name, edited(F.col(text), F.col(leaves), F.col(edits)))
    return found.withColumns({text: F.col(f"{name}.text"), leaves: F.col(f"{name}.leaves")} | {c: F.col(f"{name}.{c}") for c in COUNTS}).drop(name)


def clean_up_edits(docs: DataFrame, text: str = "text", edits: str = "edits") -> DataFrame:
    """Add the edits that clean a text: personal data becomes its kind in
    brackets, and a line that stood earlier in the text goes."""

    @F.arrow_udf("array<struct<start int, end int, new string>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            body, edits, seen, at = value.as_py() or "", [], set(), 0
            spans = sorted((start, end, kind) for kind, start, end in base_spans(body))
            for line in body.splitlines(keepends=True):
                if line.strip() and line in seen:
                    edits.append({"start": at, "end": at + len(line), "new": ""})
                seen.add(line)
                at += len(line)
            end_of_last, gone = 0, iter(sorted((e["start"], e["end"]) for e in edits))
            hidden = next(gone, None)
            for start, end, kind in spans:
                while hidden and hidden[1] <= start:
                    hidden = next(gone, None)
                if start >= end_of_last and not (hidden and hidden[0] < end):
                    edits.append({"start": start, "end": end, "new": f"[{kind}]"})
                    end_of_last = end
            rows.append(edits)
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())])))

    return docs.withColumn(edits, found(F.col(text)))


def cleaned_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document before and after the edits that clean it."""
    docs = clean_up_edits(read_table(spark, folder, "documents").select("doc_id", "text"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return edit_counted(count_leaves(docs, vocabulary), vocabulary).drop("text", "leaves", "edits")
