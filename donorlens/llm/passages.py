"""Removing passages that an earlier document already holds.

A window is a fixed number of consecutive words. Equal windows must meet to be compared, but
sending every window of a corpus is more than the corpus itself. So each window is filed under
its anchor, the least hash of the short word runs inside it: equal windows have equal anchors,
and neighbouring windows mostly share theirs, which makes one row of several windows. Within a
batch of documents, rows that repeat are settled at once and only the first is sent, so that a
passage found everywhere costs one row per batch. All work on words and windows is vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = 5  # words in the runs that anchors are chosen from
CHUNK = 1 << 20  # bytes of text hashed at a time
KEPT = 6  # bytes of a window's hash that are compared; among ten million windows of one anchor, about 0.2 pairs agree by chance

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = np.random.default_rng(17).integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of _BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(np.concatenate([[np.uint64(1)], np.full(n - 1, base).cumprod(dtype=np.uint64)]) for base in (_BASE, inverse))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 64-bit hashes of the words in bytes that end with a blank."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[data]])))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        # Whole words only, and at least one.
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK)))
        begin, end = int(starts[first]), int(ends[last - 1])
        powers, inverse = _powers(end - begin + 1)
        sums = np.concatenate([[np.uint64(0)], (_BYTE[data[begin:end]] * powers[: end - begin]).cumsum(dtype=np.uint64)])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
        first = last
    return starts, _mixed(hashes)


def _combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every `n` consecutive values."""
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i : i + size]
    return _mixed(total)


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """Least of every `n` consecutive values, by doubling."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :]) if width < n else values


FILED = "anchor int, doc_id long, first int, n int, windows binary"
_FILED = pa.schema([("anchor", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("windows", pa.binary())])


def _batches_of(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= 8 * CHUNK:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _filed_windows(window: int):
    """Rows of neighbouring windows under their anchor; rows without `windows` are already settled."""

    def rows(docs: np.ndarray, texts: list[bytes]) -> pa.RecordBatch | None:
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        starts, hashes = word_hashes(data)
        if len(hashes) < window:
            return None
        begins = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]))
        owner = np.repeat(np.arange(len(texts)), np.diff(begins))
        whole = owner[: len(owner) - window + 1] == owner[window - 1 :]  # windows within one document
        windows = _combined(hashes, window)[whole]
        anchors = _least(_combined(hashes, RUN), window - RUN + 1)[whole]
        at = np.flatnonzero(whole)
        if not len(at):
            return None
        new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (np.diff(at) != 1)]))
        counts = np.diff(np.append(new, len(at)))
        doc, first = docs[owner[at[new]]], at[new] - begins[owner[at[new]]]
        content = _mixed(np.add.reduceat(_mixed(windows), new) + counts.astype(np.uint64)) ^ anchors[new]
        order = np.lexsort((doc, content))
        leads = np.flatnonzero(np.concatenate([[True], np.diff(content[order]) != 0]))
        earliest = np.empty(len(order), np.int64)
        earliest[order] = np.repeat(doc[order][leads], np.diff(np.append(leads, len(order))))
        settled = doc > earliest
        packed = np.ascontiguousarray(windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT])
        offsets = np.append(new, len(at)).astype(np.int32) * KEPT
        stored = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
        stored = pa.compute.if_else(pa.array(settled), pa.scalar(None, pa.binary()), stored)
        # Settled rows need no company: they are spread by document.
        # Half an anchor is enough to make equal windows meet; windows are compared by their own hash.
        key = np.where(settled, _mixed(doc.astype(np.uint64)), anchors[new]).astype(np.uint32).view(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(doc), pa.array(first.astype(np.int32)), pa.array(counts.astype(np.int32)), stored], schema=_FILED
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column(0).to_numpy(), batch.column(1).cast(pa.binary()).to_pylist()
            texts = [t or b"" for t in texts]
            for first, end in _batches_of(texts):
                found = rows(docs[first:end], texts[first:end])
                if found is not None:
                    yield found

    return run


SPAN = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("n", pa.int32())])


def _spans(doc: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((doc, first, n), SPAN)], schema=SPAN)


def _known_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of rows sorted by anchor that a smaller document holds too, as runs."""

    def known(rows: pa.Table) -> pa.RecordBatch:
        anchor, doc, first, n = (rows.column(i).to_numpy() for i in range(4))
        row = np.repeat(np.arange(len(n)), n)
        windows = np.zeros((len(row), 8), np.uint8)
        windows[:, :KEPT] = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint8).reshape(-1, KEPT)
        windows = windows.view("<u8").ravel()
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        order = np.lexsort((doc[row], windows, anchor[row]))
        a, w, d = anchor[row][order], windows[order], doc[row][order]
        leads = np.flatnonzero(np.concatenate([[True], (np.diff(w) != 0) | (np.diff(a) != 0)]))
        later = np.zeros(len(row), bool)
        later[order] = d > np.repeat(d[leads], np.diff(np.append(leads, len(d))))
        hit = np.flatnonzero(later)
        if not len(hit):
            return _spans(*[np.array([], np.int64)] * 3)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)]))
        return _spans(doc[row[hit[new]]], first[row[hit[new]]] + place[hit[new]], np.diff(np.append(new, len(hit))))

    held: list[pa.Table] = []
    for batch in batches:
        settled = batch.column(4).is_null()
        done = batch.filter(settled)
        if done.num_rows:
            yield _spans(*(done.column(i) for i in (1, 2, 3)))
        rows = pa.Table.from_batches([batch.filter(pa.compute.invert(settled))])
        if not rows.num_rows:
            continue
        anchors = rows.column(0).to_numpy()
        if held and held[-1].column(0)[-1].as_py() != anchors[0]:
            yield known(pa.concat_tables(held))
            held = []
        cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
        if cut:
            # Anchors that stand alone have nothing to be compared with.
            whole = pa.concat_tables([*held, rows.slice(0, cut)])
            keys = whole.column(0).to_numpy()
            same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
            if same.any():
                yield known(whole.filter(pa.array(same[1:] | same[:-1])))
            held = []
        held.append(rows.slice(cut))
    if held:
        yield known(pa.concat_tables(held))


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, spans) for documents with words that an earlier document already has.

    Words are separated by blanks and compared unchanged. A span (first, n) stands for `n` windows
    of `window` words, the first of which begins at word `first`; each of these windows also begins
    somewhere in a document with a smaller doc_id. Windows are judged on the documents as given. Rows
    without id or text have none and repeat nothing; rows with equal doc_ids are one document.
    """
    filed = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_filed_windows(window), FILED)
    spans = filed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_known_windows, "doc_id long, first int, n int")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("spans"))


def kept_words(text: bytes | None, spans: list[dict] | None, window: int = 13) -> tuple[list[bytes], int]:
    """The words of a text outside its repeated windows, and the number of all words."""
    words = (text or b"").split()
    if not spans:
        return words, len(words)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, [s["first"] for s in spans], 1)
    np.add.at(gone, [s["first"] + s["n"] + window - 1 for s in spans], -1)
    return [words[i] for i in np.flatnonzero(gone[:-1].cumsum() == 0)], len(words)
