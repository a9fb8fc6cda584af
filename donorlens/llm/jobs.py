"""Jobs over a folder of tables: each applies one operator of this package to a whole table.

They take (spark, tables_dir) and return compact, comparable columns (counts and digests)
derived from what the operators return.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import (
    chat,
    decontamination,
    inner_products,
    line_dedup,
    neighbours,
    packing,
    passages,
    pii,
    prefix_trie,
    quality,
    simhash,
    toxicity,
    vector_codes,
)
from donorlens.llm.columns import arrow_column
from donorlens.llm.labels import fold
from donorlens.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@arrow_column(pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept_sha256", pa.string())]))
def _line_digest(texts: pa.Array, keeps: pa.Array) -> list[dict]:
    out = []
    for text, keep in zip(texts.to_pylist(), keeps.to_pylist()):
        kept, n = line_dedup.kept_lines(text, keep)
        out.append({"n_lines": n, "n_dropped": n - len(kept), "kept_sha256": sha256("\n".join(kept))})
    return out


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many go because many documents share them, and what stays."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = line_dedup.with_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return marked.select("doc_id", _line_digest("text", "_keep").alias("d")).select("doc_id", "d.*")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words benchmark passages cover, and from which items."""
    found = decontamination.leaked_spans(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely its text is of good quality. A fifth of the documents is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scorer = quality.learn_quality(docs, labels, metadata=("n_chars",))
    scored = docs.select("doc_id", held_out.alias("held_out"), scorer("text", "n_chars").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scorer(spark: SparkSession, docs: DataFrame, tables_dir: str):
    """Scorer fitted on the labelled documents outside the held-out quarter."""
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.learn_toxicity(docs, labels)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely its text is toxic, and the labelled documents nearest to it."""
    docs = _table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity_scorer(spark, docs, tables_dir)("text").alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.evidence")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), default_tokenizer(tokenizer_dir))


def default_tokenizer(folder: str | None = None) -> packing.ByteTokenizer:
    """The 50k byte-level vocabulary in `folder`, or in the folder that TOKENIZER_DIR names."""
    return packing.ByteTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


_CONVERSATION = pa.schema(
    [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ]
)


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads turns sorted by conversation back from their strings, one turn in memory at a time."""
    last, row, turns, loss = None, None, None, None

    def done() -> pa.RecordBatch:
        found = [*row[:2], turns.hexdigest(), row[2], loss.hexdigest(), row[3]]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(found, _CONVERSATION)], schema=_CONVERSATION)

    for batch in batches:
        for conversation, formatted, start, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if row is None or conversation != last:
                if row:
                    yield done()
                last, row, turns, loss = conversation, [conversation, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
            for role, text in chat.read_turns(formatted):
                row[1] += 1
                turns.update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = chat.unescape(formatted[start:end])
                row[2] += len(learned)
                loss.update(learned.encode())
            row[3] += len(formatted)
    if row:
        yield done()


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation of (conv_id, turn, role, text): digests of what its formatted turns hold.

    Turns with equal numbers are ordered by role and text.
    """
    part = F.struct(F.lit("text").alias("kind"), "text", *(F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("millis", "int"))))
    turns = conversations.select("conv_id", "turn", "role", "text", chat.format_turn("role", F.array(part)).alias("f"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(F.col("conv_id").cast("long"), "f.formatted", "f.loss_start", "f.loss_end").mapInArrow(
        _digest_conversations, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pii.find_personal_data(docs)("text").alias("f")).select("doc_id", "f.*")

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


@arrow_column(pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))
def _passage_digest(texts: pa.Array, spans: pa.Array) -> list[dict]:
    out = []
    for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        kept, n = passages.kept_words(text, own)
        out.append({"n_words": n, "n_removed": n - len(kept), "kept_sha256": sha256(b" ".join(kept))})
    return out


def dedup_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many go because an earlier document has the passage, and the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = passages.repeated_spans(docs).withColumnRenamed("doc_id", "_id").hint("shuffle_hash")
    joined = docs.join(spans, docs["doc_id"] == F.col("_id"), "left")
    return joined.select("doc_id", _passage_digest("text", "spans").alias("d")).select("doc_id", "d.*")


def search_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest whole-number inner product for every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return inner_products.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code, what the code loses, what the codes of its label lose, and the codebooks' digest."""
    coded, books = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"), "label")
    numbers = ",".join(str(n) for part in books.entries for n in part.ravel())
    coded = coded.select(
        "vec_id", "label", F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))).alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"),
    )
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(sha256(numbers)).alias("codebooks_sha256"))


_ENDS = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its conversation ids in order, one batch in memory at a time."""
    last, digest = None, None
    for batch in batches:
        done = []
        for *node, conversation in zip(*(c.to_pylist() for c in batch.columns)):
            if node == last:
                digest.update(f",{conversation}".encode())
                continue
            if last:
                done.append((*last, digest.hexdigest()))
            last, digest = node, hashlib.sha256(str(conversation).encode())
        yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, row)) for row in done], _ENDS)
    if last:
        yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, (*last, digest.hexdigest())))], _ENDS)


def summarize_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per shared beginning of `turns` (conv_id, turn, role, text): its place in the trie, its counts and a digest
    of the conversations that end with it."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    ends = ends.select("node.*", F.col("conv_id").cast("long").alias("conv_id")).repartition("depth", "a", "b")
    digests = ends.sortWithinPartitions("depth", "a", "b", "conv_id").mapInArrow(_digest_ids, "depth int, a long, b long, ends_sha256 string")
    found = nodes.join(digests.select(F.struct("depth", "a", "b").alias("node"), "ends_sha256"), "node", "left")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(
        F.col("conv_id").cast("long"), "depth", F.col("parent_conv_id").cast("long"), *(F.col(c).cast("long") for c in counts),
        F.coalesce("ends_sha256", F.lit(sha256(""))).alias("ends_sha256"),
    )
