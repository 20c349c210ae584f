"""Corpus operators on small tables that the tests make up, odd rows included."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attrition.llm import contamination, exact_copies, jobs, licences, near_copies, packing, quality, repeats, token_files, tool_calls, toxicity
from attrition.session import run_folder

SCHEMA = "doc_id long, text string"
ODD = [(5, None), (1, ""), (2, "  Two\n\nWords "), (9, "same text"), (3, "same text"), (7, "Don't STOP <|endoftext|> É é 日本語 ½ ß\x1c."), (8, "word " * 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).withColumns({"start": F.lit("clash"), "label": F.lit("clash")})


def reference_ids(end: int) -> dict[int, list[int]]:
    whole = Tokenizer.from_file(jobs.vocabulary_file())
    return {i: whole.encode(t or "", add_special_tokens=False).ids + [end] for i, t in ODD}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, odd):
    path = run_folder(spark, "test_tokens")
    token_files.write_tokens(odd, path, jobs.vocabulary_file())
    back, start = token_files.read_tokens(spark, path), 0
    digests = {r.doc_id: r for r in token_files.token_digests(back).collect()}
    rows = {r.doc_id: r for r in back.collect()}
    for i, ids in sorted(reference_ids(1).items()):
        assert rows[i].tokens == ids and (digests[i].start, digests[i].n_tokens, digests[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packing_places_every_piece(spark, odd):
    rows = packing.pack(packing.token_pieces(odd, jobs.vocabulary_file())).collect()
    expected = {(i, k // 2048): (k, len(ids[k:k + 2048]), crc(ids[k:k + 2048])) for i, ids in reference_ids(0).items() for k in range(0, len(ids), 2048)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) == 2


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    ids = [None, 2 ** 53 + 1, None, -5]
    docs = spark.createDataFrame([(i, "some words") for i in ids], SCHEMA)
    rows = packing.pack(packing.token_pieces(docs, jobs.vocabulary_file())).collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(i or 0 for i in ids) and len({(r.sequence_id, r.offset) for r in rows}) == 4


def test_crossover_improves_a_hard_packing():
    lengths = [k for k in (1024, 700, 600, 424, 400, 300, 648, 1000) for _ in range(12)]
    packer = packing.Packer(lengths, 2048, seed=1)
    first, best = packer.fit([], list(range(len(lengths)))), packer.evolve([], 60, 6)
    assert sorted(i for x in best for i in x) == list(range(len(lengths)))
    assert packer.least <= len(best) <= len(first)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies(spark, keep):
    rows = [(i, t) for i, t in enumerate([None, "", "a", "ab", "abc", "a", "abd", "a", "x" * 9000, "x" * 9000 + "y", "x" * 9000])]
    pick = max if keep == "largest" else min
    for trie_bytes in (1 << 20, 1):
        owners = {r.text: (r.keep_id, r.group_size) for r in exact_copies.text_owners(spark.createDataFrame(rows, SCHEMA), keep, trie_bytes).collect()}
        same = {t or "": [i for i, u in rows if (u or "") == (t or "")] for _, t in rows}
        assert owners == {t: (pick(ids), len(ids)) for t, ids in same.items()}
    for r in exact_copies.copy_groups(spark.createDataFrame(rows, SCHEMA), keep).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.keep_id, r.group_size, r.kept) == (pick(same[text]), len(same[text]), r.doc_id == pick(same[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_documents_with_null_or_repeated_ids_stay(spark):
    import corpus_pipeline
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("c")), (3, text("d") + " more"), (None, text("a")), (None, text("c") + " more"), (4, None)]
    distinct = exact_copies.without_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(distinct.collect(), key=str) == sorted([r for i, r in enumerate(rows) if i not in (4, 6)], key=str)
    assert sorted(near_copies.without_near_copies(distinct).collect(), key=str) == sorted([rows[i] for i in (0, 1, 2, 3, 8)], key=str)
    left = corpus_pipeline.without(distinct, lambda found: found.where(F.col("text").startswith("c0")))
    assert sorted(left.collect(), key=str) == sorted([rows[i] for i in (0, 1, 3, 5, 8)], key=str)


def test_repeated_passages_are_cut(spark):
    passage = "This passage has far more than twenty words in it, so it counts. It goes on with a second sentence that is long enough, too. End."
    docs = spark.createDataFrame([(1, f"Ünique start here.\n{passage}\nMore."), (2, f"Another öne entirely.\n{passage}\nRest of it."), (3, None), (4, "short")], SCHEMA)
    found = repeats.repeated_passages(docs)
    assert [(r.doc_id, r.first_doc_id) for r in found.collect()] == [(2, 1)]
    left = {r.doc_id: r.text for r in repeats.without_passages(docs, found).collect()}
    assert left[1] == f"Ünique start here.\n{passage}\nMore." and "second sentence" not in left[2]
    assert left[2].startswith("Another öne entirely.\n") and left[2].endswith("Rest of it.") and left[3] is None


def test_benchmark_questions_with_other_values(spark):
    question = "A train leaves the old station with 12 people and 40 kg of coal while 12 more people wait for the next slow train home today"
    other = question.replace("12", "17").replace("40 kg", "90 lb")
    mixed = question.replace("12 people", "17 people").replace("12 more", "19 more")
    docs = spark.createDataFrame([(1, f"so {question} and on"), (2, f"so {other} and on"), (3, f"so {mixed} and on"), (4, "nothing of the kind"), (5, None)], SCHEMA)
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect()} == {(1, 7), (2, 7)}


def test_toxicity_and_quality_on_held_out_rows(spark):
    """Insults and junk here are made up for the test."""
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(400):
        bad, junk = i % 4 == 0, i % 5 == 0
        text = draw.choices(words, k=30) + (["blockhead", "nitwit"] if bad else [])
        draw.shuffle(text)
        rows.append((i, " ".join(f"{w.upper()}!!" if junk else w for w in text)))
        labels.append((i, int(bad), int(not junk)))
    docs, known = spark.createDataFrame(rows + [(900, None), (901, "")], SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, grade int")
    learned = known.where("doc_id < 300")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_examples(docs, learned)).collect()}
    assert all(scores[i].predicted == t for i, t, _ in labels if i >= 300)
    assert 0 <= scores[900].score < 0.5 and scores[900].score == scores[901].score
    grades = {r.doc_id: r for r in quality.grade_texts(docs, quality.fit_grades(docs, learned)).collect()}
    assert np.mean([grades[i].kept == bool(g) for i, _, g in labels if i >= 300]) > 0.95


def test_nearest_examples_are_exact(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices([f"bad{k}" for k in range(9)], k=4)) if i % 2 else "fine words only") for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    index = toxicity.fit_examples(docs, spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int"), block=8)
    dense = np.zeros((len(index.labels), len(index.terms)))
    for t, (examples, weights) in enumerate(index.postings):
        dense[examples, t] = weights
    import pyarrow as pa
    for vector in index.vectors(pa.array(["bad1 bad2 bad2", "bad8", "fine bad3"])):
        query = np.zeros(len(index.terms))
        query[list(vector)] = list(vector.values())
        assert np.allclose(index.nearest(vector, 12)[1], np.sort(dense @ query)[::-1][:12])


def test_licence_notices(spark):
    lines = "Plain first line of ordinary prose\nReleased under the MIT License.\nLast line"
    docs = spark.createDataFrame([(i, f"ordinary text number {i} goes on\nand has another line of words") for i in range(60)] + [(100, lines), (101, None)], SCHEMA)
    found = licences.find_licences(docs, *licences.fit_licences(docs)).collect()
    assert [(r.doc_id, r.line, r.family) for r in found] == [(100, 1, "mit")]


def test_tool_calls_are_linked(spark):
    """Calls and results here are made up for the test."""
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', None), (1, 2, "b", "add", '{"x": 3, "y": 4, "note": "q\\"t"}', "a"), (1, 3, "c", "add", '{"x": "one"}', "b"),
        (1, 4, "d", "none", "{}", None), (1, 5, "e", "add", "{", None), (2, 1, "a", "add", '{"x":1,"y":1}', "b"), (2, 2, "b", "add", '{"x":1,"y":1}', "a")],
        "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 9, "z", "lost")], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", True), ("note", "string", False)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {k: r.status for k, r in rows.items()} == {(1, "a"): "linked", (1, "b"): "pending", (1, "c"): "invalid", (1, "d"): "invalid", (1, "e"): "invalid",
                                                      (1, "z"): "orphan", (2, "a"): "circular", (2, "b"): "circular"}
    assert [rows[1, k].step for k in "abc"] == [0, 1, 2]
    assert rows[1, "a"].record == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert json.loads(rows[1, "b"].record)["arguments"] == {"note": 'q"t', "x": 3, "y": 4}
    assert sorted(rows[1, "c"].problems) == ["missing y", "wrong type of x"]


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0.6 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
