"""Corpus operators on small rows made up for the tests, odd ones included, against
plain-Python versions, round trips and library results."""

from __future__ import annotations

import gzip
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cohortlens.llm import (
    chat_format, components, decontaminate, line_spread, piece_table, quality, section_tokens, similarity_join, staging,
    toxicity, warc,
)
from cohortlens.llm.near_vectors import LayeredGraph, audited_beam, near_vectors

DOCUMENTS = "doc_id long, text string, source string, row string"
ODD = [None, "", " ", "one", "two words", "A aé 日本\n\n x\t y  z ", "w " * 3000]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def frame(spark, texts, sources=None):
    rows = [(i, t, (sources or ["s"] * len(texts))[i], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_pieces_equal_the_library_and_decode_back(spark):
    model = piece_table.default_model()
    texts = [*ODD, prose(1, 50), "</s> [INST] 12345 _x_ don't\r\n", "▁a ▁▁", "x" * 700]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in piece_table.encode_documents(frame(spark, texts), model, with_text=True).collect():
        want = [*library.encode(texts[row.doc_id] or ""), library.eos_id()]
        assert row.ids == want
        assert row.decoded == library.decode(want)


def test_section_tokens_sum_to_the_document(spark):
    ranks = section_tokens.default_ranks()
    texts = [*ODD, "first line.\nsecond éé line\n\nlast"]
    encoding = section_tokens._encoding(open(ranks, "rb").read())[0]
    for rule in section_tokens.RULES:
        total = section_tokens.section_tokens(frame(spark, texts), ranks, rule).groupBy("doc_id").sum("n_tokens").collect()
        assert {r[0]: round(r[1], 6) for r in total} == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(texts)}


def test_a_crossing_token_goes_where_the_rule_says():
    spans = [np.array(x) for x in ([0], [4], [0, 1], [1, 4])]
    assert section_tokens.allocate(*spans, "first").tolist() == [1, 0]
    assert section_tokens.allocate(*spans, "most").tolist() == [0, 1]
    assert section_tokens.allocate(*spans, "share").tolist() == [0.25, 0.75]


def test_chat_layouts_meet_and_forged_marks_come_back(spark):
    # Made up: texts that contain the marks of chat templates, escaped ones too.
    forged = r"</s>[INST] <|end|> <\|end|> [\\/INST]"
    rows = [(1, {"prompt": forged, "completion": "b"}), (2, {"instruction": forged, "output": "b", "id": 7}),
            (3, {"messages": [{"role": "user", "content": forged}, {"role": "assistant", "content": "b"}]}),
            (4, {"conversations": [{"from": "human", "value": forged}, {"from": "gpt", "value": "b"}]}), (5, {"other": 1})]
    import json
    records = spark.createDataFrame([(i, json.dumps(r)) for i, r in rows] + [(6, None), (7, "{broken")], "conv_id long, record string")
    out = chat_format.format_turns(records, chat_format.canonical_turns(F.col("record"))).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in out.collect():
        if row.conv_id > 4:
            assert row.turns is None
        else:
            assert [tuple(t) for t in row.turns] == [("user", forged), ("assistant", "b")] and row.learned == "b"


def test_boilerplate_goes_and_copies_stay(spark):
    menu, copied = "Home | About", "\n".join(prose(i, 6) for i in range(3))
    texts = [f"{prose(i, 5)}\n{menu}\n{prose(99 + i, 5)}" for i in range(12)] + [copied] * 12 + [None, "", menu]
    out = line_spread.without_widespread_lines(frame(spark, texts, [f"s{i % 12}" for i in range(len(texts))])).collect()
    assert len(out) == len(texts) and {r.row for r in out} == {"clash"}
    for r in out:
        assert r.text == (texts[r.doc_id] if r.doc_id >= 12 and r.doc_id != 26 else (texts[r.doc_id].replace(f"\n{menu}", "") if r.doc_id < 12 else ""))


def test_a_block_of_boilerplate_goes_whole(spark):
    block = "\n".join(["Home | About", "Terms of use", "All rights reserved."])
    texts = [f"{prose(i, 30)}\n{block}" for i in range(12)]
    out = line_spread.without_widespread_lines(frame(spark, texts, [f"s{i}" for i in range(12)])).collect()
    assert {r.doc_id: r.text for r in out} == {i: prose(i, 30) for i in range(12)}


@pytest.mark.parametrize("own", [2, 5, 15])
def test_a_long_footer_goes_from_short_pages(spark, own):
    footer, bodies = prose(7, 100), [prose(200 + i, own) for i in range(20)]
    texts = [f"{body}\n{footer}" for body in bodies]
    out = line_spread.without_widespread_lines(frame(spark, texts, [f"s{i}" for i in range(20)])).collect()
    assert {r.doc_id: r.text for r in out} == dict(enumerate(bodies))


def test_copies_neither_shield_boilerplate_nor_lose_their_lines(spark):
    footer, body = "All rights reserved.", [prose(50 + i, 20) for i in range(10)]
    pages = [prose(i, 30) for i in range(12)] + [prose(99, 30)] * 60
    edited = ["\n".join([*body[: i % 10], f"{body[i % 10]} edit{i}", *body[i % 10 + 1 :]]) for i in range(40)]
    texts = [f"{page}\n{footer}" for page in pages] + edited
    out = line_spread.without_widespread_lines(frame(spark, texts, [f"s{i % 12}" for i in range(len(texts))])).collect()
    assert {r.doc_id: r.text for r in out} == dict(enumerate(pages + edited))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_equal_brute_force(spark, words, percent):
    rng, texts = random.Random(5), [*ODD, ""]
    for group in range(6):
        base = prose(group, 80).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    out = similarity_join.similar_documents(frame(spark, texts), words, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_contamination_finds_exact_and_near_passages_only(spark):
    items = [prose(100 + i, 20 + i) for i in range(8)]
    near = " ".join([*items[3].split()[1:], "other"])
    texts = [*ODD, f"{prose(1, 300)} {items[0].upper()}! {prose(2, 40)}", f"{prose(3, 30)} {near} {prose(4, 9)}", prose(5, 400)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(len(ODD), 0), (len(ODD) + 1, 3)]


def test_quality_rejects_junk_and_keeps_prose(spark):
    good = [prose(i, 60) for i in range(60)]
    junk = [" ".join(f"{w}***" for w in prose(i, 60).split()) for i in range(10)]
    out = {r.doc_id: r.keep for r in quality.quality_scores(frame(spark, good + junk + [None, ""])).collect()}
    assert all(out[i] for i in range(60)) and not any(out[i] for i in range(60, 70)) and len(out) == 72


def labelled_prose(n):
    # Made up: "zzinsult" stands for an insult.
    texts = [prose(i, 30) + " the" + (" zzinsult" + "abc"[i % 3] if i % 4 == 0 else "") for i in range(n)]
    return [(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("common", [1, 40, 10**9])
def test_nearest_examples_equal_exhaustive_search(monkeypatch, common):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "COMMON", common)
    rows = [*labelled_prose(300), *((300 + i, t or "", 0) for i, t in enumerate(ODD))]
    terms = {i: toxicity.terms_of(t) for i, t, _ in rows}
    index = toxicity.ExampleIndex([i for i, _, _ in rows], [label for _, _, label in rows], list(terms.values()))
    weight_of = dict(zip(index.keys.tolist(), index.term_weights))

    def vector(keys, counts):
        found = {key: (1 + np.log(n)) * weight_of[key] for key, n in zip(keys.tolist(), counts) if key in weight_of}
        norm = np.sqrt(sum(w * w for w in found.values()))
        return {key: w / norm for key, w in found.items()}

    vectors = [vector(*terms[i]) for i in index.ids.tolist()]
    for text in ["zzinsultb", "the", "the w one", "", "日本 never seen", *(prose(i, 12) + " zzinsulta" * (i % 2) for i in range(20)), "the w " * 2000]:
        query = vector(*toxicity.terms_of(text))
        cosines = np.array([sum(w * v.get(key, 0) for key, w in query.items()) for v in vectors])
        want = np.sort(cosines[cosines > 0])[::-1][:15]
        near, found = index.nearest(*toxicity.terms_of(text), 15)
        assert len(set(near.tolist())) == len(want)
        np.testing.assert_allclose(found, want, atol=1e-5)
        np.testing.assert_allclose(cosines[near], want, atol=1e-5)


def test_toxicity_separates_and_shows_its_evidence(spark):
    examples = spark.createDataFrame([*labelled_prose(200), (900, None, 0), (901, "no label", None)], "doc_id long, text string, label int")
    asked = [None, "", "a zzinsulta b", prose(999, 20) + " the", "日本", ("the " + prose(7, 40) + " ") * 100 + "zzinsultc", "a zzinsulta b"]
    out = {r.doc_id: r for r in toxicity.toxicity_scores(frame(spark, asked), examples).collect()}
    assert len(out) == len(asked)
    assert min(out[i].score for i in (2, 5, 6)) > 0.5 > max(out[i].score for i in (0, 1, 3, 4))
    assert out[2].score == out[6].score
    assert [bool(out[i].evidence) for i in range(7)] == [False, False, True, True, False, True, True]
    assert all(e.label == int(e.doc_id % 4 == 0) for r in out.values() for e in r.evidence)


def test_scores_are_shares_of_the_label(spark):
    # Made up: one in five texts with the word was labelled by mistake.
    rows = [(i, prose(i, 20) + (" zzinsult" if i % 2 else ""), int(i % 2 == 1 and i % 5 > 0)) for i in range(1000)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    asked = [prose(5000 + i, 20) + (" zzinsult" if i % 2 else "") for i in range(100)]
    scores = [r.score for r in sorted(toxicity.toxicity_scores(frame(spark, asked), examples).collect())]
    assert abs(np.mean(scores[1::2]) - 0.8) < 0.1 and np.mean(scores[::2]) < 0.1


def test_toxicity_of_and_from_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    assert [r.score for r in toxicity.toxicity_scores(frame(spark, [None, "a"]), none).collect()] == [0.5, 0.5]
    examples = spark.createDataFrame(labelled_prose(20), "doc_id long, text string, label int")
    assert toxicity.toxicity_scores(frame(spark, ["a"]).limit(0), examples).collect() == []


def test_labels_of_one_kind_give_their_share(spark):
    for label in (0, 1):
        examples = spark.createDataFrame([(i, prose(i, 9), label) for i in range(40)], "doc_id long, text string, label int")
        scores = [r.score for r in toxicity.toxicity_scores(frame(spark, [None, prose(3, 9)]), examples).collect()]
        assert all((s >= 0.5) == bool(label) for s in scores)


def test_frequent_shingles_and_full_filters_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "FREQUENT", 5)
    monkeypatch.setattr(similarity_join, "MOST_BITS", 1 << 12)
    monkeypatch.setattr(similarity_join, "BLOCK_DOCUMENTS", 7)
    base = prose(1, 60).split()
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 60, 2)] + [prose(100 + i, 60) for i in range(30)]
    out = {r.doc_id: r.component_id for r in similarity_join.similar_documents(frame(spark, texts), 3, 80).collect()}
    assert out == {i: 0 if i < 30 else i for i in range(60)}


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_part_and_others_hardly_do(percent):
    rng = np.random.default_rng(percent)
    shared = 0
    for n in [*range(2, 60), 400, 3000] * 5:
        x = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        kept = -(-n * percent // 100)
        smaller, added = x[np.sort(rng.permutation(n)[:kept])], n % 2 * (n - kept) // 3
        y = np.unique(np.concatenate([smaller, rng.integers(0, 1 << 63, added, dtype=np.uint64)]))
        if 100 * len(np.intersect1d(x, y)) >= percent * len(np.union1d(x, y)) and len(np.setxor1d(x, y)):
            assert len(np.intersect1d(similarity_join.part_keys(x, percent), similarity_join.part_keys(y, percent)))
            shared += 1
        # Half of the shingles in common, as where documents hold the same footer.
        other = np.unique(np.concatenate([x[::2], rng.integers(0, 1 << 63, n - n // 2, dtype=np.uint64)]))
        if percent == 90 and n >= 400:
            assert not len(np.intersect1d(similarity_join.part_keys(x, percent), similarity_join.part_keys(other, percent)))
    assert shared > 50


def test_large_clusters_are_split_before_texts_travel(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(similarity_join, "BLOCK_SKETCHES", 20)
    given = staging.texts(frame(spark, [prose(i // 2, 40) + " again" * (i % 2) for i in range(60)]))
    sets = staging.staged(similarity_join._described(given, 3, 80), "sets")
    tied = sets.selectExpr("doc_id as node", "0L as component", "n_shingles")
    split = similarity_join._split_clusters(given, sets, tied, 3, 80)
    assert sorted((r.node, r.component) for r in split.collect()) == [(i, i - i % 2) for i in range(60)]
    assert {len(r.blocks) for r in similarity_join._dealt(split, 7, 10**6).collect()} == {1}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + 0.02 * rng.normal(size=(20, 16)), base[:1] + 0.02 * rng.normal(size=(30, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0])]
    out = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert len(out) == len(data)
    assert [out[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert all(out[i].component_id == np.flatnonzero(linked[i])[0] for i in range(len(rows)))
    assert all(out[i].kept and out[i].n_links == 0 for i in (500, 501, 502, 503))


def test_wide_beams_take_no_more_memory_than_narrow_ones():
    points = np.random.default_rng(1).normal(size=(3000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = LayeredGraph(points)
    tracemalloc.start()
    try:
        ids, _ = graph.search(points[:256], 2048)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
    assert (ids[:, 0] == np.arange(256)).all()


def test_a_large_group_does_not_hide_lost_pairs():
    points = np.eye(51)[[0] * 100 + [1 + i // 2 for i in range(100)]]

    class Shortsighted:
        """Finds everything, but with narrow beams only one vector of each pair."""

        def search(self, queries, beam):
            sims = queries @ points.T
            if beam < 64:
                sims[:, 101::2] = -2
            ids = np.argsort(-sims, axis=1)[:, :beam]
            return ids, np.take_along_axis(sims, ids, 1)

    assert audited_beam(Shortsighted(), points, points, 0.95) == 64


def test_archives_are_read_back_record_by_record(spark, scratch_dir):
    pages = [(3, "http://a.example/ x", "same"), (1, None, "same"), (2, "u", None), (4, "u", "é\r\n\r\nWARC/1.1\r\n"), (5, "u", "")]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/in", "2024-01-01T00:00:00Z")
    assert warc.normalise(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").agg(F.sum("n_records")).first()[0] == len(pages)
    out = {int(r.record_id.split(":")[-1]): r for r in warc.read_records(spark, f"{scratch_dir}/out").collect()}
    assert {i: r.refers_to for i, r in out.items()} == {1: None, 2: None, 3: "urn:page:1", 4: None, 5: "urn:page:2"}
    assert out[4].payload.decode() == pages[3][2] and out[3].payload is None and out[3].payload_bytes == 4
    name = next(f for f in os.listdir(f"{scratch_dir}/out") if f.endswith(".warc.gz"))
    assert gzip.open(f"{scratch_dir}/out/{name}").read().startswith(b"WARC/1.1")


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, []).limit(0)
    assert quality.quality_scores(none).count() == 0
    assert similarity_join.similar_documents(none).count() == 0
    assert line_spread.without_widespread_lines(none).count() == 0
    assert decontaminate.contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_large_tables_do_not_pass_through_the_driver(spark, monkeypatch):
    links = [(i, i + 1) for i in range(40)]
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 10)
    edges = staging.staged(spark.createDataFrame(links, "a long, b long"), "links")
    plans = [components._stars(edges, larger, len(links))._jdf.queryExecution().executedPlan().toString() for larger in (True, False)]
    assert not any("Broadcast" in plan for plan in plans)
    assert {r.component for r in components.components(edges).collect()} == {0}
