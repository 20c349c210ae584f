"""Token alignment against a token-by-token walk over whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm.alignment import aligned_documents, byte_level_values
from attrition.llm.jobs import vocabulary_file
from attrition.session import run_folder

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Made up for the test: spaces of all kinds, other scripts, and the names of special tokens.
TEXTS = [None, "", " ", "  ", "a", "Plain words, and more words.", " leading  and   trailing ", "tabs\t and\n\n lines \r\n", "été à  Zürich niño. ",
         "日本語 text 👩‍👩‍👧 mixed", "don't <|endoftext|> </s> <unk> stop", "a ▁ mark that one model can't give back", "fine again",
         "non breaking   wide 　 space", "x\x00y\x1c z", "antidisestablishmentarianism 1234567890 !!!???", "same text", "same text", "word " * 4000 + "end"]


def walk(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[list, list]:
    """Groups as text and links as id pairs, from tokens with their bytes."""
    at_a = [i for i, t in a for _ in t]
    at_b = [i for i, t in b for _ in t]
    first_a, first_b = starts(a), starts(b)
    links, groups = [], []
    for k in range(len(at_a)):
        if k in first_a and k in first_b:
            groups.append(([], []))
        if k in first_a:
            groups[-1][0].append(at_a[k])
        if k in first_b:
            groups[-1][1].append(at_b[k])
        if k in first_a or k in first_b:
            links.append((at_a[k], at_b[k]))
    return [",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups], links


def starts(tokens: list[tuple[int, bytes]]) -> set[int]:
    out, at = set(), 0
    for _, t in tokens:
        out.add(at)
        at += len(t)
    return out


def expected() -> dict[int, tuple]:
    one, other = Tokenizer.from_file(vocabulary_file(FILES[0])), SentencePieceProcessor(model_file=vocabulary_file(FILES[1]))
    one.encode_special_tokens = True
    value, found = byte_level_values(), {}
    for i, text in enumerate(TEXTS):
        found[i] = (0, 0, [], [])
        if text:
            a = [(t, bytes(value[c] for c in one.id_to_token(t))) for t in one.encode(" " + text, add_special_tokens=False).ids]
            b = [(t, bytes([int(other.id_to_piece(t)[3:5], 16)]) if other.is_byte(t) else other.id_to_piece(t).replace("▁", " ").encode())
                 for t in other.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                found[i] = (len(a), len(b), *walk(a, b))
    counts = Counter(link for *_, links in found.values() for link in links)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for b in {b for _, b in counts}}
    return {i: (n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
                sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links))
            for i, (n_a, n_b, groups, links) in found.items()}


def aligned(spark, rows: list[tuple]) -> list:
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, part string")
    return aligned_documents(docs, run_folder(spark, "test_alignment"), *map(vocabulary_file, FILES)).collect()


def test_equals_a_walk_over_whole_texts(spark):
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in aligned(spark, list(enumerate(TEXTS)))}
    assert got == expected()
    assert got[11][0] == 0 and got[12][0] > 0


def test_empty_table_and_missing_ids(spark):
    assert aligned(spark, []) == []
    assert [(r.doc_id, r.n_a > 0) for r in aligned(spark, [(None, "two words"), (None, "two words")])] == [(None, True)] * 2
    assert [r.n_links for r in aligned(spark, [(1, None)])] == [0]
