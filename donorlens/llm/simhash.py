"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one per majority vote over the hashes of a document's word
shingles. Equal fingerprints form one class first, so copies cost nothing further. Classes
within the bit distance are found exactly: cut into more parts than bits may differ, two such
fingerprints agree in some of the parts, so each combination of parts is a bucket key. Within
a bucket, a table of Hamming distances to reference fingerprints (pivots) discards most pairs,
because two distances to the same pivot differ by no more than the pair's own distance; the
survivors are verified. Each bucket returns a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column, raw_texts
from donorlens.llm.components import components
from donorlens.llm.staging import staged

BUCKET = 4096  # classes a bucket should hold on average, at most
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64)


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """Majority bits of XXH64 (seed 42) over the text's word shingles, A-Z lower-cased.

    Repeated shingles count each time; a text of fewer words is one shingle; none gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends)], ">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        votes += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(shingle: int = 4):
    """Column function: the fingerprint of a text as a signed long."""

    @arrow_column(pa.int64())
    def run(texts: pa.Array) -> np.ndarray:
        found = (fingerprint(t, shingle) for t in raw_texts(texts))
        return np.fromiter(found, np.uint64, len(texts)).view(np.int64)

    return run


def _links(distance: int):
    """For one bucket's sorted fingerprints: (larger, smaller) pairs that connect all that link."""

    def run(prints: np.ndarray) -> list[tuple[int, int]]:
        table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
        order = np.argsort(table[:, 0], kind="stable")
        prints, table = prints[order], table[order]
        root = np.arange(len(prints))
        end = np.searchsorted(table[:, 0], table[:, 0] + distance, "right")
        for i in range(len(prints)):
            near = np.arange(i + 1, end[i])
            for pivot in range(1, len(PIVOTS)):
                if len(near) < 64:
                    break
                near = near[np.abs(table[near, pivot] - table[i, pivot]) <= distance]
            near = near[np.bitwise_count(prints[near] ^ prints[i]) <= distance]
            if len(near):
                joined = np.unique(root[np.append(near, i)])
                if len(joined) > 1:
                    root[np.isin(root, joined[1:])] = joined[0]
        signed = prints.view(np.int64)
        least = np.full(len(prints), np.iinfo(np.int64).max)
        np.minimum.at(least, root, signed)
        centre = least[root]
        return [(a, b) for a, b in zip(signed.tolist(), centre.tolist()) if a != b]

    return run


def _bucket_links(distance: int):
    """Streams rows sorted by bucket, so a task holds one bucket at a time."""
    links = _links(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[np.ndarray]) -> pa.RecordBatch:
            rows = links(np.concatenate(parts).view(np.uint64))
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["a", "b"])

        key, held = None, []
        for batch in batches:
            tables, keys, prints = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((np.diff(tables) != 0) | (np.diff(keys) != 0)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(keys)]):
                if first == end:
                    continue
                if key != (tables[first], keys[first]):
                    if sum(map(len, held)) > 1:
                        yield found(held)
                    key, held = (tables[first], keys[first]), []
                held.append(prints[first:end])
        if sum(map(len, held)) > 1:
            yield found(held)

    return run


def _bucket_keys(classes: int, distance: int) -> list[int]:
    """Bit masks, one per bucket table, so that close fingerprints agree under at least one.

    With `distance` + r parts, r of them are equal; more parts give longer keys, so buckets
    stay small however many classes there are.
    """
    for equal in range(1, 5):
        parts = distance + equal
        if classes <= BUCKET << (64 * equal // parts) or equal == 4:
            edges = [64 * i // parts for i in range(parts + 1)]
            masks = [sum(1 << bit for bit in range(edges[i], edges[i + 1])) for i in range(parts)]
            return [sum(chosen) for chosen in combinations(masks, equal)]
    return []


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` with an id.

    Documents link when their fingerprints differ in at most `distance` bits; component_id is
    the smallest doc_id that a document reaches over links. Null and empty texts share the
    fingerprint zero. An empty table gives an empty result.
    """
    prints = staged(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), fingerprints(shingle)("text").alias("fingerprint")), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    masks = _bucket_keys(classes.count(), distance)
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(masks)]))
    links = (
        classes.select(tables.alias("at"), "fingerprint").select("at.*", "fingerprint")
        .repartition("t", "k").sortWithinPartitions("t", "k").mapInArrow(_bucket_links(distance), "a long, b long")
    )
    roots = components(links)
    joined = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    joined = staged(joined, "fingerprint-roots")
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`docs` without all but the smallest doc_id of each group of near duplicates.

    Rows without an id stay.
    """
    copies = near_duplicates(docs, shingle, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
