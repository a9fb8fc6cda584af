"""Finding and removing benchmark passages in documents.

The benchmark's texts, lower-cased and cut into words, form a generalised suffix automaton:
the smallest machine that knows every run of words of every item. Reading a document through
it gives, after each word, the longest run of words ending there that some item contains.
Where that length reaches the window, the words are a leaked passage.

The automaton is sent to the tasks, so items are taken in blocks of a fixed number of words;
a larger benchmark means more passes over the documents, not a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column, raw_texts
from donorlens.llm.staging import staged
from donorlens.llm.words import WORD, words_of

BLOCK_WORDS = 200_000


class PassageIndex:
    """Suffix automaton over the words of benchmark items.

    A window is `window` consecutive words of an item; an item with fewer words is one window.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items if words]
        self.shortest = min([window, *(len(words) for _, words in coded)])
        for _, words in coded:
            at = 0
            for word in words:
                at = self._extend(at, word)
        self.items: list[set[str]] = [set() for _ in self.step]  # whose text holds the state's runs
        self.whole: dict[int, list[tuple[int, str | None]]] = {}  # short items that end in a state
        for name, words in coded:
            seen, at = set(), 0
            for word in words:
                at = up = self.step[at][word]
                while up > 0 and up not in seen:
                    seen.add(up)
                    if name is not None:
                        self.items[up].add(name)
                    up = self.link[up]
            if len(words) < window:
                self.whole.setdefault(at, []).append((len(words), name))
        self.found: dict[tuple[int, int], tuple[int, frozenset[str]]] = {}

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for `at` followed by `word`, on its own if longer runs shared it."""
        to = self.step[at][word]
        if self.length[to] == self.length[at] + 1:
            return to
        own = self._state(self.length[at] + 1, dict(self.step[to]), self.link[to])
        self.link[to] = own
        while at >= 0 and self.step[at].get(word) == to:
            self.step[at][word] = own
            at = self.link[at]
        return own

    def _extend(self, at: int, word: int) -> int:
        if word in self.step[at]:
            return self._split(at, word)
        new = self._state(self.length[at] + 1, {}, 0)
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def _windows(self, state: int, matched: int) -> tuple[int, frozenset[str]]:
        """Longest window ending here, and the items with a window ending here."""
        if (state, matched) not in self.found:
            longest, items, up = 0, set(), state
            while up > 0:
                here = min(matched, self.length[up])
                if here >= self.window > self.length[self.link[up]]:
                    longest, items = self.window, items | self.items[up]
                for n, name in self.whole.get(up, []):
                    if n <= here:
                        longest = max(longest, n)
                        items = items | {name} - {None}
                up = self.link[up]
            self.found[state, matched] = longest, frozenset(items)
        return self.found[state, matched]

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs of leaked words as (first word, end), and the items they come from."""
        if len(words) < self.shortest or not self.words:
            return [], set()
        ids = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        # A word of no item ends every match, so only long enough runs of known words are read.
        gaps = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        runs = np.flatnonzero(np.diff(gaps) > self.shortest)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for first, end in zip((gaps[runs] + 1).tolist(), gaps[runs + 1].tolist()):
            state = matched = 0
            for i, word in enumerate(ids[first:end].tolist(), first + 1):
                while state and word not in self.step[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.step[state]:
                    state, matched = self.step[state][word], matched + 1
                if matched < self.shortest:
                    continue
                longest, names = self._windows(state, matched)
                if longest:
                    items |= names
                    start = i - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, items


def benchmark_indexes(benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> Iterator[PassageIndex]:
    """Automata over all items of `benchmark` (item_id, text), each over about `block_words` words."""
    block, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = words_of(bytes(text or b""))
        block.append((name, words))
        size += len(words)
        if size >= block_words:
            yield PassageIndex(block, window)
            block, size = [], 0
    if block:
        yield PassageIndex(block, window)


FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
SPANS = f"doc_id long, {FOUND}"
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _match(shared):
    """What the texts in the last column hold, behind the other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            sizes, spans, items = [], [], []
            for text in raw_texts(batch.columns[-1]):
                words = words_of(text)
                found, names = index.spans(words)
                sizes.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in found])
                items.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(spans, _SPAN), pa.array(items, pa.list_(pa.string()))],
                [*batch.schema.names[:-1], "n_words", "spans", "items"],
            )

    return run


@arrow_column(_SPAN)
def _merge(spans: pa.Array) -> list[list[dict]]:
    merged = []
    for found in spans.to_pylist():
        joined: list[dict] = []
        for span in sorted(found, key=lambda s: s["start"]):
            if joined and span["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(dict(span))
        merged.append(joined)
    return merged


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for each row, `_row`, stored so that all passes see the same."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "benchmark-passes")


def _spans_by_row(rows: DataFrame, shared: list) -> DataFrame:
    """What all blocks of the benchmark find in each of `rows` (_row, doc_id, text)."""
    found = None
    for index in shared:
        own = rows.mapInArrow(_match(index), f"_row long, doc_id long, {FOUND}")
        found = own if found is None else found.unionByName(own)
    return found.groupBy("_row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        _merge(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def leaked_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: n_words, the spans of words that benchmark windows cover, and their items.

    Spans are (first word, end), merged and in order; items are item ids as strings, sorted.
    A null or empty text has no words; items without words match nothing, items without an id
    are found but not named. An empty benchmark gives documents without spans.
    """
    context = docs.sparkSession.sparkContext
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    passes = [ids.mapInArrow(_match(context.broadcast(index)), SPANS) for index in benchmark_indexes(benchmark, window)]
    if not passes:
        return ids.mapInArrow(_match(context.broadcast(PassageIndex([], window))), SPANS)
    if len(passes) == 1:
        return passes[0]
    rows = passes[0]
    for other in passes[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        _merge(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


_CUT = pa.struct([("text", pa.string()), ("keep", pa.bool_())])


def _without(text: str | None, n_words: int, spans: list[tuple[int, int]], max_share: float) -> dict:
    if spans:
        places = [m.span() for m in WORD.finditer(text)]
        pieces, at = [], 0
        for first, end in spans:
            pieces.append(text[at : places[first][0]])
            at = places[end - 1][1]
        text = "".join([*pieces, text[at:]])
    return {"text": text, "keep": sum(b - a for a, b in spans) <= max_share * n_words}


def _find_and_cut(shared, max_share: float):
    @arrow_column(_CUT)
    def run(texts: pa.Array) -> list[dict]:
        out = []
        for scalar in texts:
            text = scalar.as_py()
            words = words_of(text.encode()) if text else []
            out.append(_without(text, len(words), shared.value.spans(words)[0], max_share))
        return out

    return run


def _cut(max_share: float):
    @arrow_column(_CUT)
    def run(texts: pa.Array, sizes: pa.Array, found: pa.Array) -> list[dict]:
        rows = zip(texts, sizes.to_pylist(), found.to_pylist())
        return [_without(text.as_py(), n or 0, [(s["start"], s["end"]) for s in spans or []], max_share) for text, n, spans in rows]

    return run


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """`docs` with the same columns, leaked spans cut from `text`.

    Documents of which more than `max_share` of the words are leaked go as a whole. Null and
    empty texts stay as they are. All items are looked for in the texts as given, before any cut.
    """
    columns = docs.columns
    shared = [docs.sparkSession.sparkContext.broadcast(index) for index in benchmark_indexes(benchmark, window, block_words)]
    if not shared:
        return docs
    if len(shared) == 1:
        cut = docs.withColumn("_cut", _find_and_cut(shared[0], max_share)("text"))
    else:
        rows = _numbered(docs)
        found = _spans_by_row(rows.select("_row", F.col("doc_id").cast("long"), "text"), shared).where("size(spans) > 0")
        found = found.select("_row", F.col("n_words").alias("_n_words"), F.col("spans").alias("_spans"))
        cut = rows.join(found, "_row", "left").withColumn("_cut", _cut(max_share)("text", "_n_words", "_spans"))
    return cut.where("_cut.keep").withColumn("text", F.col("_cut.text")).select(*columns)
