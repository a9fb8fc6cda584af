"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are word beginnings, so that an insult is known in all its endings. Every term of the
examples is indexed. It weighs by its inverse document frequency in the whole corpus and by how
far its presence differs between toxic and other examples, so that texts are near by what makes
them toxic rather than by their topic, and yet a rare insult counts where nothing stronger
stands. Terms that many examples hold are added up for several documents at once, as one matrix
product. A document's other terms are read strongest first from an inverted index. The largest
weight of each term in each block of examples bounds what the unread terms can add, so most
examples are never scored in full, yet the nearest are exact. Their similarity-weighted votes give
the score, and the examples themselves are the evidence.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column, raw_texts
from donorlens.llm.labels import labelled_sample
from donorlens.llm.words import words_of

BLOCK = 256
COMMON = 12  # a term is common if more than one example in so many holds it
FEW = 64  # examples that are sooner scored one by one than by reading on
WEAK = 0.02  # cosine that a document's weakest terms may add before they are read
TOGETHER = 64  # documents whose common terms are added up at once
REMEMBERED = 1 << 16  # words that are no terms themselves and whose longest term is kept
POSTING = np.dtype([("place", np.int32), ("value", np.float32)])
HEAD, LONGEST = 4, 8  # bytes of a word that a term may have


def terms_of(word: bytes) -> list[bytes]:
    """The beginnings of a word that are terms: 4 to 8 bytes, or a shorter word as a whole."""
    return [word[:n] for n in range(HEAD, min(len(word), LONGEST) + 1)] or [word]


class LongestTerms(dict):
    """Terms and their numbers; other words give the number of the longest term they begin with, or -1."""

    def __init__(self, terms: list[bytes]):
        super().__init__((term, i) for i, term in enumerate(terms))
        self.most = len(self) + REMEMBERED

    def __missing__(self, word: bytes) -> int:
        found = self[word[:-1]] if len(word) > HEAD else -1
        if len(self) < self.most:
            self[word] = found
        return found


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors in a block-max inverted index."""

    def __init__(self, terms: list[bytes], weights: np.ndarray, examples: list[tuple[int, int, float, np.ndarray, np.ndarray]]):
        """`weights`: by term. `examples`: doc_id, label, weight, term numbers and their counts."""
        self.terms = LongestTerms(terms)
        # The term that is one byte shorter, or -1: all beginnings of a term are terms.
        self.shorter = np.array([self.terms.get(t[:-1], -1) if len(t) > HEAD else -1 for t in terms], np.int32)
        self.term_weights = weights
        self.dense = np.zeros(len(terms), np.float32)  # room for one document's vector
        vectors = [(doc, label, weight, own, self._unit(own, counts)) for doc, label, weight, own, counts in examples if len(own)]
        # Examples led by the same term share blocks, which keeps the block maxima apart.
        vectors.sort(key=lambda v: (int(v[3][np.argmax(v[4])]), v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], float)
        self.weights = np.array([v[2] for v in vectors], float)
        self.vectors = [v[3:] for v in vectors]
        places = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(v[3]) for v in vectors])
        own = np.concatenate([np.array([], np.int32), *(v[3] for v in vectors)])
        values = np.concatenate([np.array([], np.float32), *(v[4] for v in vectors)])
        order = np.argsort(own, kind="stable")
        self.starts = np.searchsorted(own[order], np.arange(len(terms) + 1))
        postings = np.empty(len(order), POSTING)
        postings["place"], postings["value"] = places[order], values[order]
        self.postings = postings.view(np.int64)  # plain numbers are faster to pick
        # Terms that many examples hold are also kept as full rows, which are faster to add up.
        common = np.flatnonzero(np.diff(self.starts) * COMMON > len(vectors))
        self.row = np.full(len(terms), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(vectors)), np.float32)
        full = self.row[own] >= 0
        self.rows[self.row[own[full]], places[full]] = values[full]
        self.largest = np.zeros((len(terms), -(-len(vectors) // BLOCK)), np.float32)
        np.maximum.at(self.largest, (own, places // BLOCK), values)
        self.top, self.sizes = self.largest.max(axis=1, initial=0), np.diff(self.starts)
        # What the examples without any term say about documents without any.
        silent = [(label, weight) for _, label, weight, own, _ in examples if not len(own)]
        self.silent = (sum(y * w for y, w in silent) + 0.5) / (sum(w for _, w in silent) + 1)

    def _unit(self, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.term_weights[own]
        return (values / (np.linalg.norm(values) or 1)).astype(np.float32)

    def held(self, words: Collection[bytes]) -> np.ndarray:
        """Numbers of all terms that `words` begin with, repeats included."""
        longest = np.fromiter(map(self.terms.__getitem__, words), np.int32, len(words))
        own = [longest[longest >= 0]]
        while len(own[-1]):
            up = self.shorter[own[-1]]
            own.append(up[up >= 0])
        return np.concatenate(own)

    def counts(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the terms in a text, ascending, and how often each occurs."""
        own, counts = np.unique(self.held([word[:LONGEST] for word in words_of(text)]), return_counts=True)
        return own, counts.astype(np.int32)

    def nearest(self, own: np.ndarray, values: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The `k` examples of largest cosine as (cosine, place), largest first, ties to the first.

        `own` and `values` are a document's vector, `scores` what its common terms add to each example.
        """
        rare = self.row[own] < 0
        terms, parts = own[rare], values[rare]
        bounds = parts * self.top[terms]
        order = np.argsort(-bounds)
        terms, parts = terms[order], parts[order]
        # Terms that together can add next to nothing are read only if too many examples are that close.
        weak = len(terms) - int(np.searchsorted(np.cumsum(bounds[order[::-1]]), WEAK))
        for now, left in ((slice(0, weak), slice(weak, None)), (slice(weak, None), slice(0, 0))):
            starts, sizes = self.starts[terms[now]], self.sizes[terms[now]]
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            at += np.arange(len(at))
            found = self.postings.take(at).view(POSTING)
            scores = scores + np.bincount(found["place"], found["value"] * np.repeat(parts[now], sizes), len(scores))
            least = np.partition(scores, -k)[-k] if len(scores) > k else 0
            reach = scores + np.repeat(parts[left] @ self.largest[terms[left]], BLOCK)[: len(scores)]
            near = np.flatnonzero((reach >= least - 1e-5) & (reach > 0))
            if len(near) <= max(FEW, k):
                break
        # Scored anew from whole vectors, so that a text's score does not depend on its neighbours in the table.
        self.dense[own] = values
        exact = np.array([self.dense[terms] @ weights for terms, weights in (self.vectors[i] for i in near.tolist())])
        self.dense[own] = 0
        best = np.lexsort((near, -exact))[:k]
        return [(float(exact[i]), int(near[i])) for i in best.tolist() if exact[i] > 0]

    def scores(self, texts: list[bytes | None], k: int) -> Iterator[tuple[float, list[int]]]:
        """For each text its score and the doc_ids of its `k` nearest examples."""
        for start in range(0, len(texts), TOGETHER):
            vectors = [(own, self._unit(own, counts)) for own, counts in map(self.counts, texts[start : start + TOGETHER])]
            common = np.zeros((len(vectors), len(self.rows)), np.float32)
            for i, (own, values) in enumerate(vectors):
                rows = self.row[own]
                common[i, rows[rows >= 0]] = values[rows >= 0]
            for (own, values), added in zip(vectors, common @ self.rows):
                yield self._vote(self.nearest(own, values, added, k) if len(own) else [])

    def _vote(self, near: list[tuple[float, int]]) -> tuple[float, list[int]]:
        if not near:
            return self.silent, []
        places = [i for _, i in near]
        votes = np.array([c for c, _ in near]) * self.weights[places]
        share = (votes @ self.labels[places] + 0.05 * self.silent) / (votes.sum() + 0.05)
        return float(share), self.ids[places].tolist()


@arrow_column(pa.list_(pa.binary()))
def _distinct_terms(texts: pa.Array) -> list[list[bytes]]:
    return [list({term for word in set(words_of(t)) for term in terms_of(word)}) for t in raw_texts(texts)]


def _term_counts(index: ExampleIndex):
    """Documents holding each term, summed over a whole task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(index.term_weights), np.int64), 0
        for batch in batches:
            for text in raw_texts(batch.column(0)):
                n += 1
                found[index.held({word[:LONGEST] for word in words_of(text)})] += 1  # once, however often a term is repeated
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(found[held], n))], ["term", "n"])

    return run


def example_index(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ExampleIndex:
    """Index over at most `per_class` labelled documents of each label, with corpus-wide idf."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, per_class)
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    held = sample.select("label", F.explode(_distinct_terms("text")).alias("term")).groupBy("term").agg(F.sum("label").alias("a"), F.count("*").alias("n"))
    # Chi-square of the two-by-two table of label and presence.
    a, n, size = F.col("a"), F.col("n"), F.lit(float(max(1, toxic + clean)))
    chi2 = size * (a * (clean + a - n) - (n - a) * (toxic - a)) ** 2 / (F.lit(float(max(1, toxic * clean))) * n * (size - n + 1e-9))
    rows = held.select("term", chi2.alias("chi2")).orderBy("term").toArrow()
    terms = [bytes(t) for t in rows["term"].to_pylist()]
    index = ExampleIndex(terms, np.ones(len(terms)), [])
    found = docs.select("text").mapInArrow(_term_counts(index), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(terms) + 1)  # the last is the number of documents
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    # A term that has nothing to do with the label has a chi-square of 1 on average.
    weights = idf * (1 + rows["chi2"].to_numpy())

    @arrow_column(pa.struct([("terms", pa.binary()), ("counts", pa.binary())]))
    def counted(texts: pa.Array) -> list[dict]:
        found = (index.counts(text) for text in raw_texts(texts))
        return [{"terms": own.astype(np.int32).tobytes(), "counts": counts.tobytes()} for own, counts in found]

    examples = sample.select("doc_id", "label", "weight", counted("text").alias("c")).select("doc_id", "label", "weight", "c.*").orderBy("doc_id").collect()
    return ExampleIndex(terms, weights, [(*r[:3], np.frombuffer(r["terms"], np.int32), np.frombuffer(r["counts"], np.int32)) for r in examples])


def learn_toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = 15, per_class: int = 1500):
    """A column function from texts to struct<score, evidence>.

    `score` runs from 0 to 1 (how likely is label 1?), `evidence` lists the doc_ids of the nearest
    examples. A text without any term of the examples, as null and empty texts, gets the share
    of label 1 among examples without any, and no evidence; without labels that is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(example_index(docs, labels, per_class))

    @arrow_column(pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))]))
    def score(texts: pa.Array) -> list[dict]:
        return [{"score": s, "evidence": e} for s, e in shared.value.scores(list(raw_texts(texts)), neighbours)]

    return score


def drop_toxic(docs: DataFrame, scorer, threshold: float = 0.3) -> DataFrame:
    """`docs` without the documents that `scorer` rates at `threshold` or above."""
    return docs.withColumn("_toxic", scorer("text")["score"]).where(F.col("_toxic") < threshold).select(*docs.columns)
