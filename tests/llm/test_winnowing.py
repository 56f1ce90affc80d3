"""Fingerprints equal a plain implementation and keep the match guarantee."""

import random

import pytest
from pyspark.sql import functions as F

from growthlens.llm.winnowing import GRAM, WINDOW, digest, likeness, with_fingerprint

ODD = [None, "", "...", "one", "one two three", "a b c d e", "a " * 40, "Ä ö Ü ß é", "漢字かな混じり文章です",
       " ".join(str(i % 7) for i in range(3000))]


def chosen_positions(hashes):
    kept = []
    for i in range(max(1, len(hashes) - WINDOW + 1)):
        window = range(i, min(i + WINDOW, len(hashes)))
        best = min(window, key=lambda p: (hashes[p], -p))
        if best not in kept:
            kept.append(best)
    return kept


def test_positions(spark):
    draw = random.Random(1)
    texts = ODD + [" ".join(draw.choice("abc") for _ in range(draw.randrange(1, 60))) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in with_fingerprint(frame, "text", "print").collect():
        words = (row.text or "").lower().split()
        if not all(w.isascii() and w.isalnum() for w in words) or not words:
            continue
        grams = [words[i:i + GRAM] for i in range(max(1, len(words) - GRAM + 1))]
        hashed = spark.createDataFrame(list(enumerate(grams)), "i int, g array<string>").select("i", F.hash("g").alias("h"))
        hashes = [r.h for r in hashed.orderBy("i").collect()]
        assert [(p.hash, p.position) for p in row.print] == [(hashes[p], p) for p in chosen_positions(hashes)]


def test_shared_passages_meet(spark):
    """Any common run of GRAM + WINDOW - 1 words leaves a common hash."""
    draw = random.Random(2)
    rows = []
    for i in range(60):
        passage = [f"p{i}w{j}" for j in range(GRAM + WINDOW - 1)]
        around = [[f"x{draw.random()}" .replace(".", "") for _ in range(draw.randrange(30))] for _ in range(4)]
        rows.append((" ".join(around[0] + passage + around[1]), " ".join(around[2] + passage + around[3])))
    frame = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    assert all(r[0] > 0 for r in frame.select(likeness("x", "y")).collect())


@pytest.mark.parametrize("text", ODD)
def test_equal_texts_have_equal_digests(spark, text):
    frame = with_fingerprint(spark.createDataFrame([(1, text), (2, text)], "id int, text string"), "text", "print")
    rows = frame.select(digest("print").alias("d"), likeness("print", "print").alias("same")).collect()
    assert rows[0].d == rows[1].d and rows[0].same == 1.0


@pytest.mark.parametrize("marked, plain", [
    ("Elle a dit «bonjour»à tous les élèves·et puis «au revoir» très tôt", "Elle a dit bonjour à tous les élèves et puis au revoir très tôt"),
    ("¿Qué hora es? Señor,¿ dónde está el niño ¿ y por qué?", "Qué hora es Señor dónde está el niño y por qué"),
])
def test_punctuation_does_not_matter(spark, marked, plain):
    frame = with_fingerprint(spark.createDataFrame([(marked,), (plain,)], "text string"), "text", "print")
    one, other = (r.print for r in frame.collect())
    assert one == other


def test_runs_without_python(spark):
    frame = with_fingerprint(spark.createDataFrame([("a",)], "text string").limit(1), "text", "print")
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
