"""Components and SimHash groups equal an exhaustive search."""

import random
import re

import pytest
import xxhash

from growthlens.llm import simhash
from growthlens.llm.components import connected_components


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


@pytest.mark.parametrize("links", [
    [],
    [(3, 3), (None, 4)],
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 60)] + [(100, i) for i in range(101, 130)],
    [(random.Random(5).randrange(80), i) for i in range(80)] * 2,
])
def test_components(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    real = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    want = smallest_reachable({n for link in real for n in link}, real)
    assert {r.id: r.component for r in connected_components(frame).collect()} == want


def plain_fingerprint(text, k):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "a b", "Ärger IST hier  und\x0bda", "x y z " * 5000])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("pairwise", [64, 2])
def test_links_join_all_close_fingerprints(spark, monkeypatch, max_bits, pairwise):
    """Also when blocks count as crowded and aren't compared pair by pair."""
    monkeypatch.setattr(simhash, "PAIRWISE_BLOCK", pairwise)
    draw = random.Random(max_bits)
    bits = {draw.getrandbits(64) for _ in range(12)}
    for value in list(bits):
        for _ in range(6):
            for _ in range(draw.randrange(1, 5)):
                value ^= 1 << draw.randrange(64)
            bits.add(value)
    bits = sorted(bits)
    signed = [b - (1 << 64) if b >= 1 << 63 else b for b in bits]
    frame = spark.createDataFrame(list(enumerate(signed)), "doc_id long, bits long")
    near = [(i, j) for i, a in enumerate(bits) for j, b in enumerate(bits) if i < j and (a ^ b).bit_count() <= max_bits]
    want = smallest_reachable(range(len(bits)), near)
    found = {r.id: r.component for r in connected_components(simhash.near_links(frame, max_bits)).collect()}
    assert {i: found.get(i, i) for i in want} == want


def test_groups_of_documents(spark, documents):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents([text, "something else entirely", text.upper(), None, "", text + " more", "   "])
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in (0, 1, 2, 3, 4, 6)] == [0, 1, 0, 3, 3, 3]
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert {0, 1, 3} <= {r.doc_id for r in kept.collect()} <= {0, 1, 3, 5}
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
