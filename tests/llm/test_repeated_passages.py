"""Repeated passages against a search of all of them."""

import random

import numpy as np
import pytest

from growthlens.llm import repeated_passages
from growthlens.llm.repeated_passages import PASSAGE, RunLengthIndex


def removed_by_search(texts):
    """For each text its repeated bytes, found by listing every passage."""
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for i, data in enumerate(raw):
        for at in range(len(data) - PASSAGE + 1):
            seen.setdefault(data[at:at + PASSAGE], []).append((i, at))
    gone = [np.zeros(len(data), bool) for data in raw]
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                gone[i][at:at + PASSAGE] = True
    return raw, gone


def check(spark, documents, texts):
    raw, gone = removed_by_search(texts)
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, (data, cut) in enumerate(zip(raw, gone)):
        assert bytes(rows[i].kept) == np.frombuffer(data, np.uint8)[~cut].tobytes()
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(data), cut.sum())
        assert rows[i].n_spans == (np.diff(cut.astype(int), prepend=0) == 1).sum()
    return gone


def made_up_corpus(seed):
    """Random words with copies, shared passages of about the least length and edits."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé日") for _ in range(draw.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (30, 45, 60, 300)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "ab" * 700, " " * 3_000, "x" * 150 + "y" * 50]
    for _ in range(40):
        texts.append(" ".join(draw.choice([prose(20), draw.choice(shared)]) for _ in range(draw.randrange(1, 8))))
    texts += texts[-5:] + [t.replace("a", "c", 1) for t in texts[-8:]]
    passage = prose(200)[:PASSAGE]
    return texts + [f"1{passage}2", f"3{passage}4", f"5{passage[:-1]}6"] + ["the same text " * 30] * 3


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_what_a_search_finds(spark, documents, seed):
    gone = check(spark, documents, made_up_corpus(seed))
    assert sum(g.sum() for g in gone) > 5_000


def test_crowded_groups_change_nothing(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", 3)
    check(spark, documents, made_up_corpus(3))


def test_passages_across_slices_of_a_long_text(spark, documents):
    draw = random.Random(6)
    long = "".join(draw.choice("abcdefgh ") for _ in range(2 * repeated_passages.SLICE + 5_000))
    edge = repeated_passages.SLICE
    gone = check(spark, documents, [long, f"x{long[edge - 150:edge + 120]}y", long[2 * edge - 10:2 * edge + 300]])
    assert gone[0].sum() == 270 + 310


def test_no_documents(spark, documents):
    assert repeated_passages.remove_repeats(documents(["x"]).limit(0)).collect() == []


def test_matching_statistics_equal_a_search():
    draw = random.Random(5)
    text = "".join(draw.choice("ab") for _ in range(120)) * 2 + "".join(draw.choice("abc") for _ in range(300))
    index = RunLengthIndex(np.frombuffer(text.encode() + b"\xff", np.uint8), 400)
    found = index.matching_statistics()
    for at in range(len(text)):
        longest = max(n for other in range(len(text)) if other != at
                      for n in [next((k for k in range(len(text)) if text[at + k:at + k + 1] != text[other + k:other + k + 1]
                                      or at + k >= len(text)), 0)])
        assert found[at] == longest, at
    assert index.runs < len(text)
