"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Exact patterns find well-formed data. A character tagger, trained on windows
around such finds, adds spans of the same kinds in forms that the patterns do
not cover. Texts are tagged in overlapping windows; each character takes its tag
from the window in whose middle it lies, and spans are read from the tags of the
whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tagger import Params, best_tags, char_codes, fit_tagger

KINDS = ("email", "ip", "card", "phone")
CORE, CONTEXT = 48, 24  # characters of a window that keep their tags, and those on either side
TAGGED_AT_ONCE = 2048  # windows

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# starting only where a run of digits starts finds the same places and stays linear on long runs
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
Span = tuple[int, int, int]  # start, end (exclusive), number of the kind


def luhn_valid(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), 0
            last = domain.end()
        else:
            last = at + 1  # an address holds no second @
        at = text.find("@", last)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and without overlap within each kind, by start and kind."""
    spans = list(_emails(text))
    if _TRIGGER.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), m.end(), 1))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn_valid(digits):
                    spans.append((m.start(), m.end(), 2))
        if "+" in text:
            spans += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _plausible(text: str, kind: int) -> bool:
    """Whether a span that only the tagger found passes the arithmetic of its kind."""
    digits = "".join(c for c in text if "0" <= c <= "9")
    if kind == 0:
        return "@" in text[1:-1]
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 12 <= len(digits) <= 19 and luhn_valid(digits)
    return 9 <= len(digits) <= 15


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First core character and codes of each window that holds a digit or an @, as all kinds do."""
    places = np.fromiter((m.start() for m in _TRIGGER.finditer(text)), dtype=np.int64)
    cores = np.unique(np.concatenate([(places - CONTEXT) // CORE, (places + CONTEXT) // CORE]))
    cores = cores[(cores >= 0) & (cores * CORE < len(text))]
    padded = np.full(len(text) + CORE + 2 * CONTEXT, 32, dtype=np.uint8)
    if len(cores):
        padded[CONTEXT:CONTEXT + len(text)] = char_codes(text)
    return cores * CORE, np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * CONTEXT)[cores * CORE]


def _tags_of(spans: list[Span], length: int) -> np.ndarray:
    tags = np.zeros(length + CORE + 2 * CONTEXT, dtype=np.int64)
    for start, end, kind in reversed(spans):
        tags[CONTEXT + start:CONTEXT + end] = kind + 1
    return tags


def learn_tagger(docs: DataFrame, windows: int = 1500) -> Params | None:
    """A tagger fitted on at most ``windows`` distinct labelled windows of the corpus.

    They are drawn by a hash of the text around them, half with pattern spans
    and half without. None if no document holds any.
    """
    half = windows // 2
    smallest = lambda found: dict(sorted(found.items())[:half])

    def label(batches):
        # tags by key and codes, without and with pattern spans; only the smallest keys of a task can be drawn
        sides = [{}, {}]
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text and _TRIGGER.search(text):
                    all_tags = _tags_of(pattern_spans(text), len(text))
                    for start, row in zip(*_windows(text)):
                        tagged = all_tags[start:start + len(row)]
                        window = xxhash.xxh3_64_intdigest(row.tobytes()) >> 1, row.astype(np.uint8).tobytes()
                        tags, found = tagged.astype(np.uint8).tobytes(), sides[bool(tagged.any())]
                        found[window] = min(tags, found.get(window, tags))
                    sides = [smallest(found) if len(found) > 8 * half else found for found in sides]
        rows = [(key, bool(side), codes, tags) for side, found in enumerate(sides)
                for (key, codes), tags in smallest(found).items()]
        kinds = {"key": pa.int64(), "marked": pa.bool_(), "codes": pa.binary(), "tags": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    found = docs.select("text").mapInArrow(label, "key long, marked boolean, codes binary, tags binary")
    # the smallest keys of each sort: a top-k, so no more than that reaches the driver
    rows = [r for side in (True, False) for r in
            found.where(F.col("marked") == side).groupBy("key", "codes").agg(F.min("tags").alias("tags"))
            .orderBy("key", "codes").limit(half).select("codes", "tags", F.lit(side).alias("marked")).collect()]
    if not any(r.marked for r in rows):
        return None
    read = lambda name: np.stack([np.frombuffer(r[name], np.uint8) for r in rows]).astype(np.int64)
    return fit_tagger(read("codes"), read("tags"), len(KINDS) + 1)


def _read_spans(text: str, starts: np.ndarray, tags: np.ndarray) -> list[Span]:
    """Spans of a text from the tags of its windows' cores."""
    at, tag = (starts[:, None] + np.arange(CORE)).ravel(), tags.ravel()
    at, tag = at[tag > 0], tag[tag > 0]
    if not len(at):
        return []
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(tag) != 0)) + 1
    return [(int(a[0]), min(int(a[-1]) + 1, len(text)), int(t[0]) - 1) for a, t in zip(np.split(at, cuts), np.split(tag, cuts))]


def tagged_spans(texts: list[str], params: Params) -> Iterator[list[Span]]:
    """The tagger's spans of each text; a few thousand windows are held at a time."""
    waiting: list[tuple[str, np.ndarray, np.ndarray]] = []
    held = 0

    def read() -> Iterator[list[Span]]:
        codes = np.concatenate([c for _, _, c in waiting])
        tags = np.concatenate([best_tags(params, codes[i:i + TAGGED_AT_ONCE])[:, CONTEXT:CONTEXT + CORE].astype(np.uint8)
                               for i in range(0, max(len(codes), 1), TAGGED_AT_ONCE)])
        cuts = np.cumsum([len(starts) for _, starts, _ in waiting])[:-1]
        for (text, starts, _), part in zip(waiting, np.split(tags, cuts)):
            yield _read_spans(text, starts, part)

    for text in texts:
        waiting.append((text, *_windows(text)))
        held += len(waiting[-1][1])
        if held >= TAGGED_AT_ONCE:
            yield from read()
            waiting.clear()
            held = 0
    if waiting:
        yield from read()


def _all_spans(texts: list[str | None], params: Params | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans, and those with the tagger's added where they overlap none."""
    base = [pattern_spans(t or "") for t in texts]
    if params is None:
        return [(b, b) for b in base]
    out = []
    for text, spans, more in zip(texts, base, tagged_spans([t or "" for t in texts], params)):
        taken = _tags_of(spans, len(text or ""))[CONTEXT:]
        new = [s for s in more if not taken[s[0]:s[1]].any()
               and _plausible(text[s[0]:s[1]], s[2])]
        out.append((spans, sorted(spans + new, key=lambda s: (s[0], s[2]))))
    return out


SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_personal_data(docs: DataFrame, params: Params | None) -> DataFrame:
    """``doc_id``, ``base`` (pattern spans) and ``spans`` (the tagger's as well) of each document.

    Spans are ordered by start, then kind; offsets count code points. A null
    text has none. Without ``params`` only the patterns are used.
    """
    def find(batches):
        for batch in batches:
            found = _all_spans(batch.column(1).to_pylist(), params)
            rows = lambda side: pa.array(
                [[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in pair[side]] for pair in found],
                pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows(0), rows(1)], ["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, base {SPANS}, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets."""
    params = learn_tagger(docs)
    text_at = docs.columns.index("text")

    def mask(batches):
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            for i, (_, spans) in enumerate(_all_spans(texts, params)):
                parts, last = [], 0
                for start, end, kind in spans:
                    if end > last:
                        parts += [texts[i][last:max(start, last)], f"<{KINDS[kind]}>" if start >= last else ""]
                        last = end
                if spans:
                    texts[i] = "".join(parts) + texts[i][last:]
            columns = batch.columns
            columns[text_at] = pa.array(texts, batch.column(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)
