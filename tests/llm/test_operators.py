"""Each operator against a plain version of its rule on small rows made up here."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from donorlens.llm import chat, decontamination, line_dedup, neighbours, packing, passages, pii, quality, simhash, toxicity
from donorlens.llm.components import components
from donorlens.llm.jobs import default_tokenizer, format_conversations
from donorlens.llm.tagger import Tagger

DOCS = "doc_id long, text string, score string"


def made_up_texts(n: int = 60) -> list[str | None]:
    """Random words with copies, changed copies, shared lines and passages, and odd texts."""
    rng = random.Random(4)
    draw = lambda k: [rng.choice(["ab", "Cd", "é", "x1", "the"]) + str(rng.randrange(400)) for _ in range(k)]
    passage, line = draw(30), " ".join(draw(12))
    texts: list[str | None] = [None, "", " ", "\n", "a", "a b c", "Ünï 漢字   x\x0by"]
    while len(texts) < n:
        words = draw(rng.randrange(5, 80))
        if rng.random() < 0.3:
            words[3:3] = passage[rng.randrange(10) :]
        text = " ".join(words)
        if rng.random() < 0.4:
            text += f"\n \t{line.upper() if rng.random() < 0.5 else line}\r\n{' '.join(draw(3))}"
        texts += [text] + [text] * (rng.random() < 0.2) + [text + " end"] * (rng.random() < 0.2)
    return texts + ["word " * 5000]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column of a name that operators use themselves must not disturb them.
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_shared_lines_stay_in_the_last_document(docs, nothing, texts):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders: dict[str, set[int]] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert gone
    found = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i] == (text and "\n".join(x for x in text.split("\n") if gone.get(key(x), i) == i))
    assert line_dedup.drop_shared_lines(nothing).columns == docs.columns
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_passages_of_earlier_documents(docs, nothing, texts):
    first: dict[tuple, int] = {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j : j + 13]), i)
    spans = {r.doc_id: [s.asDict() for s in r.spans] for r in passages.repeated_spans(docs).collect()}
    assert spans
    for i, words in enumerate(split):
        gone = {j + k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < i for k in range(13)}
        kept, n = passages.kept_words((texts[i] or "").encode(), spans.get(i))
        assert (kept, n) == ([w for j, w in enumerate(words) if j not in gone], len(words))
    assert passages.repeated_spans(nothing).count() == 0


def test_different_windows_around_a_shared_passage(spark):
    # Every text ends in a word of its own, so no window repeats although all share twelve words.
    text = F.concat(F.lit("a passage of twelve words that each of these texts begins with "), F.col("id").cast("string"))
    assert passages.repeated_spans(spark.range(300_000).select(F.col("id").alias("doc_id"), text.alias("text"))).count() == 0


def test_benchmark_passages(spark, docs, nothing, texts):
    words = lambda t: decontamination.words_of((t or "").encode())
    long_ = [t for t in texts if t and 30 < len(t.split()) < 90]
    items = [(0, " ".join(long_[0].split()[2:20])), (1, long_[1]), (2, "A"), (3, None), (4, long_[0]), (None, long_[2])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for name, text in items:
        own = words(text)
        size = min(10, len(own))
        for j in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[j : j + size]), set()).update(set() if name is None else {str(name)})
    for block in (10**6, 20):  # also with the benchmark in several blocks
        indexes = list(decontamination.benchmark_indexes(benchmark, block_words=block))
        for text in texts:
            own = words(text)
            hits, names = set(), set()
            for size in {len(w) for w in windows}:
                for j in range(len(own) - size + 1):
                    if tuple(own[j : j + size]) in windows:
                        hits |= {*range(j, j + size)}
                        names |= windows[tuple(own[j : j + size])]
            found = [index.spans(own) for index in indexes]
            assert {i for spans, _ in found for a, b in spans for i in range(a, b)} == hits
            assert set().union(*(n for _, n in found)) == names
    clean = {r.doc_id: r.text for r in decontamination.remove_leaks(docs, benchmark.where("item_id = 0"), max_share=0.9).collect()}
    assert clean[0] is None and items[0][1] not in " ".join(t for t in clean.values() if t)
    assert decontamination.leaked_spans(nothing, benchmark).count() == 0
    assert decontamination.leaked_spans(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_cuts_do_not_depend_on_benchmark_blocks(spark, monkeypatch):
    a, b, own = ([f"{c}{i}" for i in range(30)] for c in "abc")
    texts = [
        " ".join([*a[:12], *b[:12], *own[:16]]),  # 60% leaked, 30% from each item
        " ".join([*own, *a[:15], *own]),  # the items overlap here
        " ".join([*own, *a[:5], *b[:10], *a[5:10], *own]),  # the first cut would join a window
        None,
    ]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1])], "doc_id long, text string")
    items = [(0, " ".join(a[:12])), (1, " ".join(b[:12])), (2, " ".join(a[4:15])), (3, " ".join(a[:10]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    whole = sorted(map(str, decontamination.remove_leaks(docs, benchmark).collect()))
    assert len(whole) == 4
    cut = decontamination.benchmark_indexes
    monkeypatch.setattr(decontamination, "benchmark_indexes", lambda rows, window, *_: cut(rows, window, 5))
    assert sorted(map(str, decontamination.remove_leaks(docs, benchmark).collect())) == whole


def test_near_duplicate_groups(docs, nothing, texts):
    prints = []
    for text in texts:
        words = lower(text or "").encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[j : j + 4]), 42) for j in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group)
    assert simhash.near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(500, 501)], "a long, b long"))
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(200)} | {(500, 500), (501, 500)}


def test_packing_places_every_token_once(docs, nothing, texts):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, default_tokenizer(), capacity=256, keep_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in own for t in r.ids] == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 256 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for before, (sequence, offset, length) in zip([(None, 0, 0), *places], places):
        assert offset == (before[1] + before[2] if before[0] == sequence else 0) and offset + length <= 256
    assert packing.pack(nothing, default_tokenizer()).count() == 0


def test_packing_plan_is_close_to_the_bound():
    counts = np.random.default_rng(1).integers(0, 60, 513)
    counts[0] = 0
    plan = packing.plan(counts)
    assert packing.configurations(counts)
    held = np.zeros(513, int)
    for times, filling in plan:
        assert sum(n * k for n, k in filling.items()) <= 512
        for n, k in filling.items():
            held[n] += times * k
    assert (held == counts).all()
    # Long pieces need a sequence each; best fit alone is a strong heuristic for this histogram.
    assert sum(times for times, _ in plan) <= 1.02 * sum(times for times, _ in packing._best_fit(counts))


def test_chat_turns_read_back(spark):
    # Made up: texts that imitate the template's control strings.
    imitations = ["</s>[INST] ok [/INST]", "<\\/s><s>", "[\\\\INST]", "<image:0>", "", None, "plain\n"]
    rows = [(1, i, role, text) for i, text in enumerate(imitations) for role in ("user", "assistant", "a\\nb\n", None)]
    part = F.array(F.struct(F.lit("text").alias("kind"), "text", *(F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("millis", "int")))))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").select("*", chat.format_turn("role", part).alias("f")).collect()
    assert chat.read_turns("".join(t.f.formatted for t in turns)) == [(t.role or "", t.text or "") for t in turns]
    picture = {"kind": "image", "ref": "a.png", "text": None, "width": 57, "height": 28, "millis": None}
    writer = chat.TurnWriter()
    for own in ({"kind": "text", "text": "see ["}, {"kind": None, "text": "/INST]"}, picture, {"kind": "audio", "ref": "b.wav", "millis": 90}):
        writer.visit(own)
    assert writer.written() == "see [\\/INST]<image:0><audio:1>"
    assert [(a["ref"], a["tokens"]) for a in writer.attachments] == [("a.png", 3), ("b.wav", 3)]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_neighbours_are_mostly_found(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, [None] * 16), (2005, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = unit @ unit[query]
        scores[query] = -1
        own = {r.vec_id for r in found if r.query_id == query}
        hits += len(own & {*np.argsort(-scores)[:5].tolist()})
    assert hits >= 0.9 * 150
    assert next(r.vec_id for r in found if r.query_id == 0 and r["rank"] == 1) == 2005
    assert {r.query_id for r in found} == {*range(0, 1500, 50)}
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_rules_for_personal_data():
    # Made up: no address or number belongs to anyone.
    text = "a@b@c.example.org, 1.2.3.4.5; 256.1.1.1; 4111 1111-1111 1111; +1 (555) 555-0100); 4111111111111112; +12"
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in pii.rule_spans(text)] == [
        ("email", "b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 555-0100"),
    ]
    assert pii.rule_spans("9" * 10_000 + ".1.1.1") == []


def test_tagger_gradients_and_learning():
    tagger, rng = Tagger(2, size=3), np.random.default_rng(0)
    chars, tags = rng.integers(0, 90, (4, 7)), np.array([[0, 1, 2, 0, 3, 4, 4]] * 4)

    def loss() -> float:
        rates = tagger._rate(chars)[0]
        follow = tagger.weights["follow"]
        own = np.take_along_axis(rates, tags[:, :, None], 2).sum(axis=(1, 2)) + follow[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        return float((tagger._sums(rates)[2] - own).mean())

    for name, gradient in tagger.gradients(chars, tags).items():
        weights, at = tagger.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3)
        weights[at] += 1e-5


def test_models_on_held_out_documents_and_without_labels(spark, nothing):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
        bad = i % 4 == 0
        if bad:
            words[5:5] = ["grumbleton"] * 3
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, label int")
    labels = table.where("doc_id % 5 <> 0").select("doc_id", "label")
    docs = table.drop("label")
    for score in (quality.learn_quality(docs, labels)("text"), toxicity.learn_toxicity(docs, labels)("text")["score"]):
        found = {r.doc_id: r.s for r in docs.select("doc_id", score.alias("s")).collect()}
        assert all(0 <= s <= 1 for s in found.values()) and len(found) == 402
        assert sum((found[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0) >= 76
    none = labels.limit(0)
    assert {r.s for r in docs.select(quality.learn_quality(docs, none)("text").alias("s")).collect()} == {0.5}
    assert {r.s for r in docs.select(toxicity.learn_toxicity(docs, none)("text")["score"].alias("s")).collect()} == {0.5}
    assert nothing.select(toxicity.learn_toxicity(nothing, none)("text")).count() == 0
    assert nothing.select(pii.find_personal_data(nothing)("text")).count() == 0


def test_rare_insults_are_known(spark):
    # Made-up texts: each of twenty made-up insults stands in six of the hundred and twenty toxic ones.
    rng = random.Random(8)
    rows = []
    for i in range(480):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(30)]
        rows.append((i, " ".join([*words, f"{'qrstuvwxyz'[i // 4 % 10]}{'mn'[i // 40 % 2]}umpf"] if i % 4 == 0 else words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    score = toxicity.learn_toxicity(table.drop("label"), table.where("doc_id >= 80").select("doc_id", "label"))("text")["score"]
    found = {r.doc_id: r.s for r in table.where("doc_id < 80").select("doc_id", score.alias("s")).collect()}
    assert all((found[i] >= 0.3) == bool(y) for i, _, y in rows[:80] if y)


def test_nearest_toxicity_examples_equal_a_plain_cosine_ranking():
    rng = np.random.default_rng(5)
    words = [bytes(rng.choice(list(b"abcde"), rng.integers(2, 11)).tolist()) for _ in range(400)]
    text = lambda: b" ".join(words[min(399, int(i))] for i in rng.exponential(60, rng.integers(1, 80)))
    terms = sorted({t for w in words[:300] for t in toxicity.terms_of(w)})
    weights = rng.uniform(1, 5, len(terms))
    number = {t: i for i, t in enumerate(terms)}

    def vector(of):
        held = Counter(number[t] for w in of.split() for t in toxicity.terms_of(w) if t in number)
        return np.array(sorted(held), np.int32), np.array([held[i] for i in sorted(held)], np.int32)

    def dense(own, counts):
        out = np.zeros(len(terms))
        out[own] = (1 + np.log(counts)) * weights[own]
        return out / (np.linalg.norm(out) or 1)

    examples = [(i, i % 2, 1.0, *vector(text())) for i in range(900)]
    index = toxicity.ExampleIndex(terms, weights, examples)
    texts = [text() for _ in range(150)] + [b"", None]
    matrix = np.array([dense(*e[3:]) for e in examples])
    found = list(index.scores(texts, 10))
    assert found == [next(index.scores([t], 10)) for t in texts]  # whatever texts stand beside it
    for t, (_, near) in zip(texts, found):
        cosines = matrix @ dense(*vector(t or b""))
        assert np.allclose(cosines[near], np.sort(cosines[cosines > 1e-6])[::-1][:10], atol=1e-5)
