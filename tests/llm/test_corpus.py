"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seriesmart.llm import (decontaminate, mixing, neighbours, passages, secret_scan, sharding, simhash, tokens,
                            toxicity, wrappers)
from seriesmart.llm.components import connected_components

WORDS = [a + b + c for a in ("ba", "ko", "ti", "mur", "sel") for b in ("lan", "dor", "vi", "pek") for c in ("a", "os", "in", "et")]
DOCS = "doc_id long, text string, source string, toxic string, shard int, place string"


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, copied, nearly copied, empty, null, blank, very long and odd texts."""
    made: dict[int, str | None] = {i: prose(i, 60 + i) for i in range(30)}
    base = prose(99, 400)
    made |= {100 + i: base.replace(base.split()[7 * i + 3], "changed", 1) for i in range(12)}
    made |= {200: base, 201: base, 202: base.upper(), 210: "", 211: None, 212: " \n\t ", 213: "one", 214: "One",
             215: "In. " * 3000, 216: prose(5, 30_000), 217: "é ß x 漢字 " * 20, 218: "a" * 30_000}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:2], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, toxic int")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked) -> dict:
    """Smallest node reachable from each, by repeated search."""
    found = {}
    for start in sorted(nodes):
        if start not in found:
            todo = [start]
            while todo:
                node = todo.pop()
                if node not in found:
                    found[node] = start
                    todo += [other for other in nodes if linked(node, other)]
    return found


@pytest.mark.parametrize("dense_key", [256, 1])
def test_near_duplicates_equal_brute_force(docs, texts, dense_key):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = roots(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(docs, dense_key=dense_key).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in texts}
    assert len(set(expected.values())) < len(texts) - 10


@pytest.mark.parametrize("bits", [0, 3, 5, 7])
def test_fingerprint_links_lose_no_pair(spark, bits):
    values = [random.Random(i).getrandbits(63) for i in range(20)]
    values += [v ^ sum(1 << b for b in random.Random(v).sample(range(63), n)) for v in values for n in range(1, 9)]
    prints = spark.createDataFrame([(v,) for v in set(values)], "bits long")
    expected = roots(set(values), lambda a, b: (a ^ b).bit_count() <= bits)
    found = {r.node: r.root for r in connected_components(simhash.fingerprint_links(prints, bits)).collect()}
    assert {v: found.get(v, v) for v in expected} == expected


def test_fingerprints_are_not_sent_to_every_machine(spark):
    path = tempfile.mkdtemp(prefix="prints-", dir="/tmp") + "/table"
    spark.range(1000).select(F.xxhash64("id").alias("bits")).write.parquet(path)
    links = simhash.fingerprint_links(spark.read.parquet(path))
    for rows in (links, connected_components(links)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in links._jdf.queryExecution().executedPlan().toString()


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_one_document_of_each_group_stays(docs, texts):
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_leaks_equal_brute_force(spark, docs, texts):
    long, short = texts[216].split(), texts[3].split()
    items = {1: " ".join(long[20_000:20_040]).upper() + "!", 2: " ".join(short[5:35] + ["other"] * 4),
             3: " ".join(short[5:20] + ["other"] * 15), 4: "too short", 5: None, 6: ""}

    def grams(text: str | None) -> set:
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    own = {i: grams(t) for i, t in texts.items()}
    expected = {(d, i) for i, item in items.items() if grams(item) for d in texts
                if len(grams(item) & own[d]) >= 0.8 * len(grams(item))}
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected >= {(216, 1), (3, 2)}


def test_secrets_by_pattern_and_by_look(spark, docs):
    secret = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"  # made up, like all secrets here
    text = f'ünï PASSWORD: "hunter22" api_key=abc AKIA{"Q7" * 8} then {secret} end'
    assert [text[a:b] for a, _, b in secret_scan.pattern_spans(text)] == [
        'PASSWORD: "hunter22', f"AKIA{'Q7' * 8}", secret]
    training = [f'{prose(i, 30)} token = "{random.Random(i).getrandbits(160):040x}" {prose(i + 500, 30)}' for i in range(80)]
    field = secret_scan.train(training + [prose(i + 900, 60) for i in range(80)])
    hidden = f"{prose(1, 20)} token = \"{secret[:-1]}·\" {prose(2, 20)} {secret}"
    assert hidden[-40:] in [hidden[a:b] for a, b in field.spans(hidden)]
    tokens_ = hidden.split()
    scores = field.potentials(tokens_)
    assert (field.tags(tokens_) == field._best(scores, False, False)).all()  # the shortcut changes nothing
    rows = secret_scan.scan_secrets(docs, field).collect()
    assert len(rows) == docs.count() and not any(r.n_assign or r.n_access for r in rows)


def test_passages_are_found_despite_insertions(spark, docs):
    shared = prose(777, 60)
    rows = [(1, f"{prose(1, 90)} {shared} {prose(2, 50)}"), (2, f"x {prose(3, 33)} {shared}"), (3, prose(4, 200)),
            (4, None), (5, ""), (None, shared)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.is_first) for r in found) == [(1, 1, True), (2, 1, False)]
    texts = dict(rows)
    assert all(texts[r.doc_id].encode()[r.start:r.stop].decode() in shared for r in found)
    data = prose(8, 400_000).encode()  # longer than one block
    starts, stops, words = passages.split_words(data)
    assert len(set(words.tolist())) == len(WORDS) and [data[a:b].decode() for a, b in zip(starts, stops)] == data.decode().split()
    digests, first, after = passages.chunks(words)
    assert (after > first).all() and len(first) == len(words) - 50
    moved, _, _ = passages.chunks(passages.split_words(b"inserted " + data)[2])
    assert len(set(digests) - set(moved)) < 5
    assert passages.repeated_passages(docs).count() > 0


def test_first_document_of_a_passage_has_it_whole(spark):
    copy = prose(50, 228).split()
    rows = [(1000, " ".join(copy[90:120]) + " end"), (1001, " ".join(copy)), (1002, " ".join(copy)),
            (2000, prose(51, 60)), (2001, f"{prose(51, 60)} {prose(52, 90)}"), (2002, f"{prose(51, 60)}\n{prose(52, 90)}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id, r.n_words) for r in found if r.doc_id < 2000} == {(1001, 1001, 228), (1002, 1001, 228)}
    # What an earlier document has of a longer repeat is first there, the rest in the next one.
    assert {(r.doc_id, r.first_doc_id, r.n_words) for r in found if r.doc_id >= 2000} == {
        (2000, 2000, 60), (2001, 2000, 60), (2001, 2001, 140), (2002, 2000, 60), (2002, 2001, 140)}


def test_repeats_of_51_words_are_found_to_the_word(spark):
    rows = []
    for i in range(0, 400, 2):  # words of 3 letters, where white space takes much of a passage
        drawn = random.Random(i)
        own = [" ".join(f"{drawn.randrange(1000):03}" for _ in range(n)) for n in (40, 40, 40, 40, 51 - i % 4 // 2)]
        rows += [(i, f"{own[0]} {own[4]} {own[1]}"), (i + 1, f"{own[2]} {own[4]} {own[3]}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id, r.n_words) for r in found} == {(i + k, i, 51) for i in range(0, 400, 4) for k in (0, 1)}
    texts = dict(rows)
    assert all(len(texts[r.doc_id][r.start:r.stop].split()) == 51 for r in found)


@pytest.mark.parametrize("min_words, crowded", [(2, 1000), (5, 2), (9, 1000), (51, 3)])
def test_passages_cover_what_a_search_of_all_windows_finds(spark, monkeypatch, min_words, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    drawn = random.Random(min_words)
    shared = [drawn.choices("abcdefgh", k=drawn.randrange(min_words - 1, 3 * min_words)) for _ in range(6)] + [["in"] * 2 * min_words]
    texts = {i: [w for _ in range(4) for w in drawn.choices(WORDS, k=drawn.randrange(12)) + drawn.choice(shared)] for i in range(40)}
    holders = defaultdict(set)
    for i, words in texts.items():
        for at in range(len(words) - min_words + 1):
            holders[tuple(words[at:at + min_words])].add(i)
    expected = {(i, at, min(having)) for i, words in texts.items() for at in range(len(words) - min_words + 1)
                if len(having := holders[tuple(words[at:at + min_words])]) > 1}
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    found = set()
    for r in passages.repeated_passages(rows, min_words).collect():
        begin = len(" ".join(texts[r.doc_id]).encode()[:r.start].split())
        found |= {(r.doc_id, begin + k, r.first_doc_id) for k in range(r.n_words - min_words + 1)}
    assert found == expected


def test_neighbouring_windows_travel_in_one_row(spark):
    text = prose(60, 500)
    shared = passages.chunks(passages.split_words(text.encode())[2])[0].view(np.int64) >> 32
    rows = spark.createDataFrame([(1, text, shared.tolist(), [])], "doc_id long, text string, shared array<int>, crowded array<int>")
    found = passages._windows(rows, 51, crowded=False).collect()
    assert sorted(r.word + k for r in found for k in range(len(r.window))) == list(range(450))
    assert len(found) < 450 / 4


def test_shards_keep_rows_when_one_is_appended(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = sharding.assign_shards(many, 40).toPandas(), sharding.assign_shards(many, 41).toPandas()
    joined = before.merge(after, on="doc_id")
    assert (joined.grown_shard_x == joined.shard_y).all()
    moved = joined[joined.shard_x != joined.shard_y]
    assert set(moved.shard_y) == {40} and 0.015 < len(moved) / len(joined) < 0.035
    assert before.groupby("shard").size().between(380, 620).all()
    rows = sharding.assign_shards(docs, 3).toPandas()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert rows[rows.doc_id == 211][["size", "text_crc32"]].values.tolist() == [[16, 0]]


def test_neighbours_reach_recall(spark):
    draw = np.random.Generator(np.random.PCG64(5))
    vectors = (draw.normal(size=(20, 16)) * 3)[draw.integers(20, size=6000)] + draw.normal(size=(6000, 16))
    vectors[5000:5400] = vectors[5000]  # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(6000, None), (6100, []), (6200, [0.0] * 16), (6300, [float("nan")] * 16), (6400, [1.0]), (6500, [None] * 16)]
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 6000, 100))
    exact, hits = np.float32(vectors).astype(float), 0
    for query, near in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        distance[query] = np.inf
        near.sort()
        assert [rank for rank, _, _ in near] == list(range(1, 11))
        assert [v for _, v, _ in near] == [v for _, v in sorted((s, v) for _, v, s in near)]
        assert all(abs(distance[v] - s) < 1e-9 for _, v, s in near)
        hits += len({v for _, v, _ in near} & set(np.lexsort((np.arange(6000), distance))[:10]))
    assert hits / (10 * len(found)) >= 0.9


def test_page_text_leaves_out_furniture(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Home</a></nav>'
            '<div class="cookie-notice">We use cookies</div><article><h1>{0} &amp; B</h1><p>One <b>two</b>\n {0}<br>'
            'four<div>Share this story</div><p>5 {0}</p><form>Mail</form><section class="comments"><p>Nice</p></section>'
            "</article><footer>&copy; x</footer>")
    rows = [(i, f"https://h.example/{i}", page.format(prose(i, 20))) for i in range(6)]
    rows += [(10, None, None), (11, "x", ""), (12, "https://other.example/", "plain < text"), (13, "https://o.example", page.format("é"))]
    found = {r.page_id: (r.text, r.n_chars) for r in wrappers.page_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[13][0] == "é & B One two é four Share this story 5 é"
    assert found[2][0].endswith(prose(2, 20)) and "Share this" not in found[2][0]  # fixed on all pages of the host
    assert [found[i] for i in (10, 11, 12)] == [("", 0), ("", 0), ("plain < text", 12)]


def test_chunked_token_counts_equal_whole_texts(docs, texts):
    model = tokens.read_model()
    whole = tokens._encoder(model)
    for text in filter(None, texts.values()):
        assert {tokens.count_tokens(text, model, c, o) for c, o in ((4000, 50), (700, 8))} == {len(whole.encode(text))}
    rows = {r.doc_id: r for r in tokens.token_counts(docs, model).collect()}
    assert all(r.n_tokens == len(whole.encode(texts[i] or "")) and r.n_bytes == len((texts[i] or "").encode())
               and r.over_limit == (r.n_tokens > 4096) for i, r in rows.items())


def test_toxicity_on_held_out_rows_and_exact_neighbours(spark, docs, labels):
    rude = ["grobnik", "flatzo"]  # made-up insults
    rows = [(i, f"{prose(i, 40)} {rude[i % 2]} {rude[i // 2 % 2]}" if i % 4 == 0 else prose(i, 42), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.toxicity_scores(table.drop("toxic"), table.drop("text")).collect()}
    held_out = [i for i in scored if scored[i].held_out]
    assert np.mean([scored[i].predicted == rows[i][2] for i in held_out]) > 0.95 and len(held_out) > 80
    model = toxicity.fit(table, table.drop("text"))
    dense = np.zeros((len(model.index.ids), len(model.vocabulary) + 1))
    for term, (at, weight) in model.index.postings.items():
        dense[at, term] = weight
    for _, text, _ in rows[:12]:
        query = model.vector(toxicity._Terms(model.vocabulary).counts(text))
        exact = np.round(sum(dense[:, t] * w for t, w in query.items()), 12)
        best = np.lexsort((np.arange(len(exact)), -exact))[:10]
        assert [i for _, i in model.index.nearest(query, 10)] == best.tolist()
    assert toxicity.toxicity_scores(docs, labels).count() == docs.count()
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_equal_texts_are_equally_toxic(spark):
    """Also where some copies are labelled, and with ids that are texts."""
    rows = [(f"doc-{i}", f"{prose(i % 90, 30)} {'grobnik' if i % 3 else ''}", int(i % 3 > 0)) for i in range(360)]  # a made-up insult
    table = spark.createDataFrame(rows, "doc_id string, text string, toxic int")
    scores = defaultdict(set)
    for row in toxicity.toxicity_scores(table.drop("toxic"), table.drop("text").filter("hash(doc_id) % 2 = 0")).collect():
        scores[rows[int(row.doc_id[4:])][1]].add(row.score)
    assert len(scores) == 90 and all(len(found) == 1 for found in scores.values())


def test_mix_meets_every_budget(docs, texts):
    rows = mixing.mix_plan(docs.dropDuplicates(["doc_id"])).toPandas()
    source = {r.doc_id: r.source for r in docs.collect()}
    rows["source"] = rows.doc_id.map(source).fillna("~")
    sums = rows.groupby("source").agg(size=("size", "sum"), own=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums.own).all() and (rows.taken <= 3 * rows["size"]).all()
    assert (sums.taken - sums.target).abs().max() <= 0.5 and abs(sums.target.sum() - sums.own.sum()) < 1e-3
    # The shares by repeated hand-out: what a full source can't take goes to the others by weight.
    weights = dict(zip(sorted(sums.index), (1, 2, 3, 1, 2)))
    target, left, open_ = dict.fromkeys(weights, 0.0), float(sums.own.sum()), set(weights)
    while left > 1e-6:
        share = left / sum(weights[s] for s in open_)
        left = 0.0
        for s in sorted(open_):
            target[s] += share * weights[s]
            if target[s] >= 3 * sums.own[s]:
                left += target[s] - 3 * sums.own[s]
                target[s] = 3.0 * sums.own[s]
                open_.discard(s)
    assert all(abs(target[s] - sums.target[s]) < 1e-3 for s in target)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} <= set(texts.values())


def test_empty_tables_give_empty_results(spark, no_docs, labels):
    items = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    results = [simhash.near_duplicates(no_docs), simhash.one_per_group(no_docs), decontaminate.benchmark_leaks(no_docs, items),
               secret_scan.scan_secrets(no_docs), passages.repeated_passages(no_docs), sharding.assign_shards(no_docs),
               tokens.token_counts(no_docs, tokens.read_model()), toxicity.toxicity_scores(no_docs, labels),
               toxicity.without_toxic(no_docs, labels), mixing.mix_plan(no_docs), mixing.mixed_documents(no_docs),
               neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               wrappers.page_texts(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_runs_on_stored_tables(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, folder).filter("shard between 0 and 39").count() > 50
