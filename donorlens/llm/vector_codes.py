"""Compressing vectors into short codes: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds in whole numbers. Each vector keeps, for each of its
parts, the entry it was assigned and the exact distance to it. When a round moves only some
entries, a part whose own entry stayed fixed compares its stored distance with the moved entries
alone, since nothing else can have changed; the other parts look at the whole codebook. Ties go to
the lower index either way, so the result equals that of plain rounds.

Vectors never leave their task. A round sends home one sum and one count per entry, and its
assignments are cached for the next round. A lost executor's share is computed again from the
table, by at most as many steps as there were rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.staging import staged
from donorlens.llm.vectors import lists, matrix, usual_length, whole_vectors


@dataclass
class Codebooks:
    """Entries of each part position, and which of them moved in the last round."""

    entries: list[np.ndarray]  # per part: one row per entry
    moved: list[np.ndarray]

    @classmethod
    def starting_with(cls, vectors: np.ndarray, parts: int) -> Codebooks:
        """The parts of the given vectors as entries; parts differ by one component if they must."""
        cut = np.array_split(vectors, parts, axis=1)
        return cls(cut, [np.ones(len(vectors), bool) for _ in cut])

    def cut(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, np.cumsum([e.shape[1] for e in self.entries])[:-1], axis=1)

    def assign(self, vectors: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
        """Brings `codes` and `distances` (a row per vector, a column per part) up to date in place."""
        for p, part in enumerate(self.cut(vectors)):
            entries, moved, code, distance = self.entries[p], self.moved[p], codes[:, p], distances[:, p]
            lost = moved[code]
            self._take_nearest(part, np.flatnonzero(lost), entries, np.arange(len(entries)), code, distance, True)
            if moved.any():
                self._take_nearest(part, np.flatnonzero(~lost), entries, np.flatnonzero(moved), code, distance, False)

    @staticmethod
    def _take_nearest(part, rows, entries, looked_at, code, distance, anew: bool) -> None:
        if not len(rows):
            return
        found = np.stack([((part[rows] - entries[e]) ** 2).sum(axis=1) for e in looked_at], axis=1)
        best = found.argmin(axis=1)  # the first, and so the lowest index, of equal ones
        index, least = looked_at[best], found[np.arange(len(rows)), best]
        nearer = anew | (least < distance[rows]) | ((least == distance[rows]) & (index < code[rows]))
        code[rows[nearer]], distance[rows[nearer]] = index[nearer], least[nearer]

    def move(self, sums: dict[tuple[int, int], tuple[int, list[int]]]) -> None:
        """Puts each entry at the floored mean of its parts; entries without parts stay."""
        for p, entries in enumerate(self.entries):
            new = entries.copy()
            for e in range(len(entries)):
                if (p, e) in sums:
                    rows, totals = sums[p, e]
                    new[e] = [total // rows for total in totals]
            self.entries[p], self.moved[p] = new, (new != entries).any(axis=1)


def _assigned(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, distances = (matrix(batch.column(name)).copy() for name in ("codes", "distances"))
            books.assign(matrix(batch.column("numbers")), codes, distances)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], lists(codes, pa.int32()), lists(distances, pa.int64())], names=batch.schema.names
            )

    return run


def _summed(books: Codebooks):
    """One row per used entry and task: how many parts it has, and their sums by component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(e) for e in books.entries]
        rows = [np.zeros(len(e), np.int64) for e in books.entries]
        for batch in batches:
            codes = matrix(batch.column("codes"))
            for p, part in enumerate(books.cut(matrix(batch.column("numbers")))):
                np.add.at(sums[p], codes[:, p], part)
                rows[p] += np.bincount(codes[:, p], minlength=len(rows[p]))
        used = [(p, int(e), int(rows[p][e]), i, int(v)) for p in range(len(sums)) for e in np.flatnonzero(rows[p]) for i, v in enumerate(sums[p][e])]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "entry", "rows", "place", "total"), u)) for u in used], pa.schema(
            [("part", pa.int32()), ("entry", pa.int32()), ("rows", pa.int64()), ("place", pa.int32()), ("total", pa.int64())]
        ))

    return run


def _entry_sums(state: DataFrame, books: Codebooks) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """At most one number per component of the codebooks comes back."""
    partial = state.select("numbers", "codes").mapInArrow(_summed(books), "part int, entry int, rows long, place int, total long")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    found: dict[tuple[int, int], tuple[int, list[int]]] = {}
    for r in partial.groupBy("part", "entry", "place").agg(F.sum("rows").alias("rows"), total).orderBy("part", "entry", "place").collect():
        found.setdefault((r["part"], r["entry"]), (r["rows"], []))[1].append(int(r["total"]))
    return found


def compress_vectors(
    vectors: DataFrame, *keep: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """Codes of `vectors` (vec_id, embedding), and the codebooks to read them with.

    Returns rows (vec_id, *keep, codes, distances): per part the index of its entry and the squared
    distance to it, in units of 1 / scale. The codebooks start as the vectors with the smallest ids
    (all, if there are fewer than `entries`). Vectors that are null, hold a null or non-finite
    component or have another length than most are left out; repeated rows count each. An empty
    table gives no rows and no codebooks.
    """
    known = whole_vectors(vectors, scale, *keep)
    length, rows = usual_length(known)
    known = known.where(F.size("numbers") == length)
    if not rows:
        return known.selectExpr("id vec_id", *keep, "numbers codes", "cast(numbers as array<long>) distances"), Codebooks([], [])
    first = known.select("id", "numbers").orderBy("id", "numbers").limit(entries).collect()
    books = Codebooks.starting_with(np.array([r["numbers"] for r in first], np.int64), parts)
    none = F.array_repeat(F.lit(0), parts)
    state = known.withColumns({"codes": none, "distances": none.cast("array<long>")})
    cached = None
    for _ in range(rounds):
        state = state.mapInArrow(_assigned(Codebooks([*books.entries], [*books.moved])), state.schema).persist(StorageLevel.MEMORY_AND_DISK)
        books.move(_entry_sums(state, books))
        if cached:
            cached.unpersist()
        cached = state
    final = state.mapInArrow(_assigned(books), state.schema)
    coded = staged(final.select(F.col("id").alias("vec_id"), *keep, "codes", "distances"), "vector-codes")
    if cached:
        cached.unpersist()
    return coded, books
