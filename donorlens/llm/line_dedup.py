"""Removing lines that many documents share, keeping one document's copy.

Only 128-bit hashes of long enough lines leave the documents. They are range-partitioned by
(hash, document, position), largest document first, so a line found in a third of the corpus
is spread over many tasks. Each task streams its sorted rows with constant memory: the first
document of a hash is the one that keeps its lines, later ones are dropped once enough
documents have shown up. A hash that crosses a partition border is settled afterwards from
per-hash totals. The result is one compressed bitmap per changed document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column
from donorlens.llm.staging import staged

BLANKS = b" \t\n\v\f\r"


def _shared_line_hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, docs, positions = [], [], [], []
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for doc, text in zip(batch.column(0).to_pylist(), texts):
                if doc is None or text is None or len(text) < min_chars:
                    continue
                for position, line in enumerate(text.split(b"\n")):
                    if len(line) < min_chars:
                        continue
                    key = line.strip(BLANKS).lower()  # bytes.lower changes A-Z alone
                    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
                        continue
                    digest = xxhash.xxh3_128_intdigest(key)
                    high.append(digest >> 64)
                    low.append(digest & 0xFFFFFFFFFFFFFFFF)
                    docs.append(doc)
                    positions.append(position)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.array(np.array(low, np.uint64).view(np.int64)),
                    pa.array(docs, pa.int64()),
                    pa.array(positions, pa.int32()),
                ],
                ["high", "low", "doc_id", "position"],
            )

    return run


def _first_occurrences(min_docs: int):
    """Streams rows sorted by (high, low, doc_id descending, position).

    Yields the lines to drop (`open` false) and, for the first and last hash of the partition,
    what is needed to settle them together with the neighbouring partitions (`open` true;
    `seen` is the number of documents already counted).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first_run, seen, last_doc, keeper, held = None, True, 0, None, None, []
        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(i).to_numpy() for i in range(4)]
            high, low = columns[0], columns[1]
            # A hash that differs from both neighbours inside the batch occurs once: skip it.
            same = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
            used = np.ones(len(high), bool)
            used[1:-1] = same[1:] | same[:-1]
            for h, l, doc, position in zip(*(c[used].tolist() for c in columns)):
                if (h, l) != key:
                    first_run = key is None
                    key, seen, last_doc, keeper, held = (h, l), 0, None, doc, []
                if doc != last_doc:
                    seen, last_doc = seen + 1, doc
                if first_run:
                    out.append((h, l, doc, position, True, 0))
                    continue
                if seen < min_docs:
                    held.append((h, l, doc, position))
                    continue
                out += [(*row, False, 0) for row in held if row[2] != keeper]
                held = []
                if doc != keeper:
                    out.append((h, l, doc, position, False, 0))
            yield _rows(out)
        if key is not None and not first_run:
            if seen >= min_docs:
                yield _rows([(*key, keeper, -1, True, seen)])
            else:
                yield _rows([(*row, True, 0) for row in held])

    return run


OCCURRENCE = "high long, low long, doc_id long, position int"
STREAMED = pa.schema(
    [("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64()), ("position", pa.int32()), ("open", pa.bool_()), ("seen", pa.int64())]
)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(STREAMED)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STREAMED)], schema=STREAMED)


@arrow_column(pa.binary())
def _bitmap(dropped: pa.Array) -> list[bytes]:
    maps = []
    for positions in dropped.to_pylist():
        keep = np.ones(max(positions) // 8 * 8 + 8, bool)
        keep[positions] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes()))
    return maps


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, keep) for every document that loses lines.

    Lines are compared without blanks at both ends and with A-Z in lower case. One of at least
    `min_chars` code points found in at least `min_docs` documents stays only in the largest
    doc_id that holds it. `keep` is a zlib-compressed bitmap with one bit per line, at least up to the
    last dropped one; later lines stay. Rows without id or text lose nothing; rows that repeat
    a doc_id count as one document. An empty table gives an empty result.
    """
    lines = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_shared_line_hashes(min_chars), OCCURRENCE), "line-hashes")
    order = [F.col("high"), F.col("low"), F.col("doc_id").desc(), F.col("position")]
    streamed = staged(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_first_occurrences(min_docs), f"{OCCURRENCE}, open boolean, seen long"),
        "line-occurrences",
    )
    border = streamed.where("open")
    # At most two hashes per partition are open, so the totals are small enough to broadcast.
    totals = (
        border.groupBy("high", "low", "doc_id").agg(F.max("seen").alias("seen"))
        .groupBy("high", "low").agg(F.max("doc_id").alias("keeper"), F.greatest(F.count("*"), F.max("seen")).alias("n"))
        .where(F.col("n") >= min_docs)
    )
    settled = border.where("position >= 0").join(F.broadcast(totals), ["high", "low"]).where("doc_id < keeper")
    dropped = streamed.where("not open").select("doc_id", "position").unionByName(settled.select("doc_id", "position"))
    return dropped.groupBy("doc_id").agg(F.collect_set("position").alias("dropped")).select("doc_id", _bitmap("dropped").alias("keep"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines of `text` that its bitmap keeps, and the number of all lines."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]], len(lines)


@arrow_column(pa.string())
def _apply(texts: pa.Array, keeps: pa.Array) -> list[str | None]:
    return [t if k is None else "\n".join(kept_lines(t, k)[0]) for t, k in zip(texts.to_pylist(), keeps.to_pylist())]


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """`docs` with its bitmap in column `_keep` (null: keep all).

    The bitmaps are the small side: hashing them spares a sort of the texts.
    """
    maps = bitmaps.select(F.col("doc_id").alias("_id"), F.col("keep").alias("_keep")).hint("shuffle_hash")
    return docs.join(maps, docs["doc_id"] == F.col("_id"), "left").drop("_id")


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """`docs` with the same columns and the shared lines cut from `text`."""
    joined = with_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
    return joined.withColumn("text", _apply("text", "_keep")).select(*docs.columns)
