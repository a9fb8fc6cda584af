"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are no more lengths than tokens in a sequence. So the
corpus is cut into token pieces and counted by length; the plan is made from that histogram alone
and its size does not depend on the corpus. The plan solves the configuration linear program
(how often to use each way of filling a sequence) by multiplicative weights: a length covered
less than others becomes dearer, and a knapsack dynamic program finds the dearest filling. The
solution is rounded down and what is left is packed best-fit. Pieces then find their places by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column
from donorlens.llm.staging import staged

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level BPE vocabulary file (JSON), read once and built on first use in each process.

    Gives the ids that the `tokenizers` library gives without adding special tokens, faster.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.source = file.read()

    def __getstate__(self):
        return {"source": self.source}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        found = json.loads(self.source)
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        # In the file, printable Latin-1 characters stand for their own byte, and the characters
        # from U+0100 on for the remaining bytes in order.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
        ranks = {bytes(byte[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in special}
        return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str | None) -> np.ndarray:
        return self.encoding.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def _pieces(shared, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, kept = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(shared.value.ids(text.as_py()), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), part, seen[end - start]))
                    seen[end - start] += 1
                    if keep_ids:
                        kept.append(ids[start:end])
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 7, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _dearest(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: for every room, the best total price and the length to take first."""
    capacity = len(prices) - 1
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[1 : room + 1] + best[room - 1 :: -1] if room > 1 else prices[1:2]
        take[room] = np.argmax(values) + 1
        best[room] = values[take[room] - 1]
    return best, take


def configurations(counts: np.ndarray, rounds: int = 150, step: float = 0.9) -> list[tuple[int, dict[int, int]]]:
    """Fillings of a sequence with how often to use each, from the linear program, rounded down.

    `counts[l]` is the number of pieces of length l, for l from 0 to the capacity.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    covered = np.zeros(capacity + 1)
    used: dict[tuple, float] = {}
    for _ in range(rounds):
        # The price of a token falls with the covered share and is higher in long pieces, which
        # are the hard ones to place; lengths without supply are worthless.
        share = covered / np.maximum(counts, 1)
        prices = np.where((counts > 0) & (share < 1), lengths * (1 + 0.1 * np.exp(-4 * share) * lengths / capacity), -1.0)
        prices[0] = 0
        if prices.max() <= 0:
            break
        best, take = _dearest(prices)
        # One table prices the best filling around every length: start with the least covered.
        before = covered.sum()
        for lead in np.argsort(np.where(prices > 0, share, 2), kind="stable")[:64].tolist():
            if prices[lead] <= 0:
                break
            filling, room = Counter([lead]), capacity - lead
            while room and prices[take[room]] > 0:
                filling[int(take[room])] += 1
                room -= int(take[room])
            times = step * min((counts[n] - covered[n]) / k for n, k in filling.items())
            if room or times < 1:
                continue
            used[tuple(sorted(filling.items()))] = used.get(tuple(sorted(filling.items())), 0) + times
            for n, k in filling.items():
                covered[n] += times * k
        if covered.sum() == before:  # what is left is too little for a whole sequence of its kind
            break
    return [(int(times), dict(filling)) for filling, times in used.items() if times >= 1]


def _best_fit(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing over a histogram: equal sequences are handled together."""
    capacity = len(counts) - 1
    open_: dict[int, list[tuple[int, Counter]]] = defaultdict(list)  # by room left
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        room = length
        while left and room <= capacity:
            while left and open_.get(room):
                times, filling = open_[room].pop()
                if times > left:
                    open_[room].append((times - left, filling))
                    times = left
                # Sequences with space for it take several pieces of the same length at once.
                each = min(room // length, max(1, left // times))
                open_[room - each * length].append((times, filling + Counter({length: each})))
                left -= times * each
            room += 1
        if left:
            each = capacity // length
            if left >= each:
                open_[capacity - each * length].append((left // each, Counter({length: each})))
            if left % each:
                open_[capacity - left % each * length].append((1, Counter({length: left % each})))
    return [(times, dict(filling)) for group in open_.values() for times, filling in group]


def plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Fillings and their numbers of sequences that together hold every piece exactly once."""
    chosen = configurations(counts)
    left = counts.astype(np.int64).copy()
    for times, filling in chosen:
        for length, each in filling.items():
            left[length] -= times * each
    return chosen + _best_fit(left)


class Places:
    """Where the piece with a given rank among those of its length goes."""

    def __init__(self, fillings: list[tuple[int, dict[int, int]]]):
        sequence, ranks = 0, Counter()
        slots = defaultdict(list)  # by length: first rank, first sequence, offset
        for times, filling in fillings:
            offset = 0
            for length, each in sorted(filling.items(), reverse=True):
                for _ in range(each):
                    slots[length].append((ranks[length], sequence, offset))
                    ranks[length] += times
                    offset += length
            sequence += times
        self.sequences = sequence
        self.slots = {length: np.array(rows, np.int64).T for length, rows in slots.items()}

    def find(self, length: int, rank: int) -> tuple[int, int]:
        first, sequence, offset = self.slots[length]
        at = np.searchsorted(first, rank, "right") - 1
        return int(sequence[at] + rank - first[at]), int(offset[at])


def pack(docs: DataFrame, tokenizer: ByteTokenizer, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and `end_id`; null text counts as empty. A document longer than
    `capacity` is cut into pieces of that length, only the first of which may be shorter. `start`
    counts the document's ids before the piece, `offset` its place in the sequence. With
    `keep_ids` the ids come along as column `ids`. Repeated rows are packed each; a null doc_id
    is kept as it is; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = PIECES + (", ids array<int>" if keep_ids else "")
    pieces = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(shared, capacity, end_id, keep_ids), schema), "pieces")
    groups = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(Places(plan(counts)))

    @arrow_column(pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]))
    def placed(lengths: pa.Array, ranks: pa.Array) -> list[dict]:
        found = (places.value.find(n, r) for n, r in zip(lengths.to_pylist(), ranks.to_pylist()))
        return [{"sequence_id": s, "offset": o} for s, o in found]

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    joined = pieces.join(ranked, ["length", "part"]).withColumn("at", placed("length", F.col("before") + F.col("nth")))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return joined.select(*kept, "at.sequence_id", "at.offset", *(["ids"] if keep_ids else []))
