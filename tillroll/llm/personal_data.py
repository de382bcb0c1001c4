"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual forms.  A character-level model, trained on the
spans that the patterns find and on altered copies of them (a phone number
without its plus, other separators in a card number), adds forms that the
patterns miss.  Spans of the patterns always stay.

The model tags overlapping windows of each text.  Where a window's border cuts a
span off, the model tags again in a wider window that holds the longest possible
datum around it.  Spans of all windows are reconciled over the whole text: none
may overlap another or one of the patterns.  An added span
must still carry the digits or the @ of its kind, so windows without any digit
or @ are skipped, which changes no result.

Null texts count as empty.  Offsets are code points, ends exclusive.  If the
table has nothing to train on, only the patterns are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.char_tagger import CharTagger, symbols
from tillroll.llm.storage import unused_name
from tillroll.sources.inputs import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW, OVERLAP = 96, 48
#: Characters of the longest datum (an e-mail address has 254 at most, here with a blank on each side of its @),
#: and the wider window, which has room for it on both sides of a cut span.
LONGEST, WIDE_WINDOW = 256, 704
#: Rows that the model's training windows are taken from, and training windows, at most.
TRAINING_ROWS, TRAINING_WINDOWS = 20_000, 3_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_HINT = re.compile("[0-9@]")


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from every @, so that long words without one cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


#: What an added span must look like: an address with blanks around its @, digits between separators.
_FORMS = {
    "email": re.compile(r"[\w.%+-]+ ?@ ?[\w-]+(\.[\w-]+)+"),
    "ip": re.compile(r"[0-9]{1,3}( ?\. ?[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]+([ ./-][0-9]+)*"),
    "phone": re.compile(r"\(?[0-9]+\)?([ ./-]{1,2}\(?[0-9]+\)?){2,}"),
}


def _plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether the model's span is one whole datum of its kind."""
    span, around = text[start:end], text[start - 1 : start] + text[end : end + 1]
    if not _FORMS[kind].fullmatch(span) or any(map(str.isalnum, around)):
        return False
    digits = _digits(span)
    if kind == "ip":
        return all(int(part) <= 255 for part in re.findall("[0-9]+", span))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _altered(kind: str, text: str) -> str:
    """The same datum in a form that the patterns miss."""
    if kind == "phone":
        return text.lstrip("+")
    if kind == "card":
        return re.sub("[ -]", ".", text) if re.search("[ -]", text) else ".".join(re.findall(".{1,4}", text))
    return text.replace("@", " @ ") if kind == "email" else text.replace(".", " . ")


def training_windows(text: str) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Windows of a text with their spans: as it stands, altered, and with the spans cut out."""
    spans = base_spans(text)
    for kind, start, end in spans:
        room = max(1, min(WINDOW - OVERLAP, WINDOW - (end - start)))  # a longer span than the window shows its beginning
        low = max(0, start - (start * 31) % room)
        before, after = text[low:start], text[end : low + WINDOW]
        if any(s < low + WINDOW and e > low and (s, e) != (start, end) for _, s, e in spans):
            continue
        for datum in (text[start:end], _altered(kind, text[start:end])):
            yield before + datum + after, [(kind, len(before), min(len(before) + len(datum), WINDOW))]
        yield before + after, []
    if not spans and text:
        hint = _HINT.search(text)
        low = max(0, hint.start() - OVERLAP) if hint else 0
        yield text[low : low + WINDOW], []


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> CharTagger | None:
    """Train the model on a bounded sample of the rows, picked by a hash of their key."""
    n = docs.count()
    share = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    sample = docs.where(share < TRAINING_ROWS / max(n, 1)).select(F.col(key).cast("string").alias("k"), F.col(text).alias("t"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                for i, (window, spans) in enumerate(training_windows(value.as_py() or "")):
                    rows.append({"k": k, "i": i, "plain": not spans, "t": window, "spans": [f"{a}:{b}:{c}" for a, b, c in spans]})
            schema = pa.schema([("k", pa.string()), ("i", pa.int32()), ("plain", pa.bool_()), ("t", pa.string()), ("spans", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_pylist(rows, schema)

    found = sample.mapInArrow(windows, "k string, i int, plain boolean, t string, spans array<string>")
    order = [F.xxhash64("k"), F.col("k"), F.col("i")]
    rows = [r for plain in (False, True) for r in found.where(F.col("plain") == plain).orderBy(*order).limit(TRAINING_WINDOWS // 2).collect()]
    if not any(r["spans"] for r in rows):
        return None
    gold = np.zeros((len(rows), WINDOW), int)
    for tags, row in zip(gold, rows):
        for kind, start, end in (span.split(":") for span in row["spans"]):
            tags[int(start) : int(end)] = 2 + 2 * KINDS.index(kind)
            tags[int(start) : int(start) + 1] -= 1
    model = CharTagger(KINDS)
    model.train(np.array([symbols(r["t"], WINDOW) for r in rows]), gold)
    return model


def _wide_windows(cut: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Text, start and cut spans of windows that hold whatever datum the (text, start, end) in ``cut`` belong to."""
    held: list[tuple[int, int]] = []
    text = at = -1
    for i, start, end in sorted(set(cut), key=lambda c: (c[0], c[2], c[1])):
        if held and (i != text or start + LONGEST >= at + WIDE_WINDOW):
            yield text, at, held
            held = []
        if not held:
            text, at = i, max(0, end - LONGEST - OVERLAP)
        held.append((start, end))
    if held:
        yield text, at, held


def added_spans(texts: list[str], base: list[list[tuple[str, int, int]]], model: CharTagger) -> list[list[tuple[str, int, int]]]:
    """What the model finds in each text beside the base spans."""
    stride, places, windows = WINDOW - OVERLAP, [], []
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    cut: list[tuple[int, int, int]] = []

    def whole(i: int, at: int, width: int, start: int, end: int) -> bool:
        return (start > 0 or at == 0) and (end < width or at + width >= len(texts[i]))

    def tag() -> None:
        for (i, at), spans in zip(places, model.spans(np.array(windows))):
            for kind, start, end in spans:
                if not whole(i, at, WINDOW, start, end):
                    cut.append((i, at + start, at + end))
                elif _plausible(kind, texts[i], at + start, at + end):
                    found[i].append((kind, at + start, at + end))
        places.clear()
        windows.clear()

    def tag_cut() -> None:
        wide = list(_wide_windows(cut))
        for few in (wide[n : n + 64] for n in range(0, len(wide), 64)):
            tagged = model.spans(np.array([symbols(texts[i][at : at + WIDE_WINDOW], WIDE_WINDOW) for i, at, _ in few]))
            for (i, at, pieces), spans in zip(few, tagged):
                for kind, start, end in spans:
                    asked = any(at + start < e and s < at + end for s, e in pieces)
                    if asked and whole(i, at, WIDE_WINDOW, start, end) and _plausible(kind, texts[i], at + start, at + end):
                        found[i].append((kind, at + start, at + end))

    for i, text in enumerate(texts):
        hint = _HINT.search(text)
        while hint:
            cell = hint.start() // stride
            for at in (max(0, cell - 1) * stride, cell * stride):
                if not places or places[-1] < (i, at):
                    places.append((i, at))
                    windows.append(symbols(text[at : at + WINDOW], WINDOW))
            if len(windows) >= 512:
                last = places[-1]
                tag()
                if (cell + 1) * stride < len(text):
                    places.append(last)  # keeps the next window from being taken twice
                    windows.append(symbols(text[last[1] : last[1] + WINDOW], WINDOW))
            hint = _HINT.search(text, (cell + 1) * stride)
    tag()
    tag_cut()
    kept = []
    for spans, fixed in zip(found, base):
        chosen: list[tuple[str, int, int]] = []
        taken = sorted((s, e) for _, s, e in fixed)
        starts = [s for s, _ in taken]
        last_end = np.maximum.accumulate([e for _, e in taken]) if taken else []
        for kind, start, end in sorted(set(spans), key=lambda s: (s[1], -s[2], s[0])):
            near = np.searchsorted(starts, end)  # so many base spans begin before this one ends
            if (near == 0 or last_end[near - 1] <= start) and (not chosen or chosen[-1][2] <= start):
                chosen.append((kind, start, end))
        kept.append(chosen)
    return kept


def with_spans(docs: DataFrame, model: CharTagger | None, name: str, text: str = "text") -> DataFrame:
    """Add a column ``name`` with fields base and added: arrays of (kind, start, end), by kind and start."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some ten thousand numbers
    span = "array<struct<kind string, start int, end int>>"

    @F.arrow_udf(f"struct<base {span}, added {span}>")
    def spans(texts: pa.Array) -> pa.Array:
        values = [t.as_py() or "" for t in texts]
        base = [base_spans(t) for t in values]
        added = added_spans(values, base, shared.value) if shared.value else [[] for _ in values]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        columns = [[[dict(zip(("kind", "start", "end"), s)) for s in sorted(row, key=lambda s: (KINDS.index(s[0]), s[1]))] for row in rows] for rows in (base, added)]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c in columns], ["base", "added"])

    return docs.withColumn(name, spans(F.col(text)))


def find(docs: DataFrame, model: CharTagger | None, text: str = "text") -> DataFrame:
    """Add the arrays of :func:`with_spans` as columns ``base`` and ``added``, which replace any of these names."""
    name = unused_name(docs, "found")
    return with_spans(docs, model, name, text).withColumns({c: F.col(f"{name}.{c}") for c in ("base", "added")}).drop(name)


def mask(docs: DataFrame, model: CharTagger | None, text: str = "text") -> DataFrame:
    """Put each span's kind in brackets in its place; of overlapping spans, the first and longest counts."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, base: pa.Array, added: pa.Array) -> pa.Array:
        out = []
        for value, *found in zip(texts, base, added):
            body = value.as_py()
            spans = sorted(((s["start"], -s["end"], s["kind"]) for part in found for s in part.as_py()))
            if spans:
                pieces, at = [], 0
                for start, end, kind in spans:
                    if start >= at:
                        pieces += [body[at:start], f"[{kind.upper()}]"]
                    at = max(at, -end)
                body = "".join([*pieces, body[at:]])
            out.append(body)
        return pa.array(out, pa.string())

    name = unused_name(docs, "found")
    return with_spans(docs, model, name, text).withColumn(text, masked(F.col(text), f"{name}.base", f"{name}.added")).drop(name)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the folder's ``documents`` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find(docs, fit(docs))
    place = F.array(*[F.lit(k) for k in KINDS])
    every = F.array_sort(
        F.transform(F.concat("base", "added"), lambda s: F.struct(F.array_position(place, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end")))
    )
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    named = F.transform(every, lambda s: F.struct(F.element_at(place, s["k"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    kinds = F.transform(F.concat("base", "added"), lambda s: s["kind"])
    counts = {f"n_{k}": (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in KINDS}
    return found.select(
        "doc_id", *[c.alias(name) for name, c in counts.items()], F.sha2(listed("base"), 256).alias("base_sha256"), listed(named).alias("spans")
    )
