"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Exact rules find the well-formed cases. A character tagger, trained on windows in which the rules
have labelled such spans, finds what is written a little differently and adds spans of which it
is confident. All four kinds hold a digit or an @, so only text around these is tagged: in
overlapping windows, whose decisions are joined so that each character is judged by the window
that sees most of its surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column
from donorlens.llm.tagger import Tagger, coded

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 96, 48, 24
CONFIDENT = 0.9
TRAINING_WINDOWS = 3000

_TRIGGER = re.compile(r"[0-9@]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting inside a run of digits never helps: the run's first digit would have matched too.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def rule_spans(text: str) -> list[Span]:
    """Well-formed personal data, by start, then kind; spans of one kind do not overlap."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _TRIGGER.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that cover all digits and @ with some text around them."""
    starts: list[int] = []
    for m in _TRIGGER.finditer(text):
        first, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if not starts or first >= starts[-1] + WINDOW:
            starts.append(first)
        while starts[-1] + WINDOW < end:
            starts.append(starts[-1] + STRIDE)
    return starts


def _window(text: str, start: int) -> np.ndarray:
    chars = np.full(WINDOW, 96)
    own = coded(text[start : start + WINDOW])
    chars[: len(own)] = own
    return chars


def tagged_spans(windows: list[int], likely: Iterable[np.ndarray], text: str) -> list[Span]:
    """Spans from tag probabilities of a text's windows, reconciled over their overlaps."""
    tags: dict[int, tuple[int, int, float]] = {}
    reach = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for start, rows in zip(windows, likely):
        best = rows.argmax(axis=1)
        for i in np.flatnonzero(best):
            if start + i < len(text) and reach[i] >= tags.get(start + i, (-1,))[0]:
                tags[start + i] = (reach[i], best[i], rows[i, best[i]])
        for i in np.flatnonzero(best == 0):
            if reach[i] > tags.get(start + i, (WINDOW,))[0]:
                del tags[start + i]
    spans: list[list] = []
    for at in sorted(tags):
        _, tag, chance = tags[at]
        kind, begins = divmod(int(tag) - 1, 2)
        if begins == 0 or not spans or spans[-1][2] != at or spans[-1][1] != kind:
            spans.append([at, kind, at + 1, chance, begins == 0])
        else:
            spans[-1][2], spans[-1][3] = at + 1, min(spans[-1][3], chance)
    return [(a, kind, b) for a, kind, b, chance, whole in spans if whole and chance >= CONFIDENT and b - a >= 7]


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chars, tags = [], []
        for text in batch.column(0).to_pylist():
            spans = rule_spans(text) if text else []
            for start in window_starts(text or ""):
                own = np.zeros(WINDOW, np.int64)
                for a, kind, b in spans:
                    if a < start + WINDOW and b > start:
                        own[max(0, a - start) : b - start] = 2 * kind + 2
                        if a >= start:
                            own[a - start] = 2 * kind + 1
                chars.append(_window(text, start))
                tags.append(own)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.list_(pa.int32())) for c in (chars, tags)], ["chars", "tags"])


def train_tagger(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger fitted on at most `windows` windows labelled by the rules; none without any span."""
    found = docs.select("text").mapInArrow(_training_windows, "chars array<int>, tags array<int>")
    # A window that begins inside a span shows no beginning to learn from.
    found = found.where(F.col("tags")[0].isin(0, *range(1, 2 * len(KINDS), 2))).dropDuplicates(["chars"])
    rows = found.orderBy(F.xxhash64("chars"), "chars").limit(windows).toPandas()
    chars, tags = (np.array(rows[c].tolist(), np.int64).reshape(-1, WINDOW) for c in ("chars", "tags"))
    return Tagger(len(KINDS)).fit(chars, tags) if tags.any() else None


def all_spans(texts: list[str | None], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text: the spans of the rules, and these with what the tagger adds.

    Windows of many texts are tagged together, a fixed number at a time.
    """
    texts = [text or "" for text in texts]
    starts = [window_starts(text) if tagger else [] for text in texts]
    ahead = ((text, start) for text, own in zip(texts, starts) for start in own)
    tagged = (row for part in iter(lambda: list(islice(ahead, 512)), []) for row in tagger.likely(np.array([_window(*w) for w in part])))
    for text, own in zip(texts, starts):
        base = rule_spans(text)
        found = tagged_spans(own, tagged, text) if own else []
        yield base, sorted({*base, *(s for s in found if all(s[2] <= b[0] or s[0] >= b[2] for b in base))})


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


def find_personal_data(docs: DataFrame):
    """A column function from texts to struct<base, spans>: arrays of (start, kind, end).

    `base` holds what the rules find, `spans` also what the tagger adds; places are code points,
    `end` is exclusive. The tagger is trained on `docs`. Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_tagger(docs))

    @arrow_column(pa.struct([("base", SPANS), ("spans", SPANS)]))
    def find(texts: pa.Array) -> list[dict]:
        named = lambda spans: [{"start": a, "kind": KINDS[kind], "end": b} for a, kind, b in spans]
        return [{"base": named(base), "spans": named(spans)} for base, spans in all_spans(texts.to_pylist(), shared.value)]

    return find
