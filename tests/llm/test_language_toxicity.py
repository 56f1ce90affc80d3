"""Language and toxicity models on held-out documents and odd ones."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from growthlens.llm import jobs, language_id, toxicity


def test_languages_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = jobs.identify_languages(spark, folder)
    rows = (found.where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
            .where("lang is not null and text is not null").select("lang", "lang_pred").collect())
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_languages_of_odd_texts(spark, documents):
    docs = documents(["the cat and the dog", None, "", "123 !?", "THE CAT", "the " * 50_000])
    profiles = language_id.learn_profiles(docs)
    rows = {r.doc_id: r for r in language_id.identify_languages(docs, profiles).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["en", "und", "und", "und", "en", "en"]
    assert rows[1].score == 0 and all(0 <= r.score <= 1 for r in rows.values())
    nothing = language_id.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_every_labelled_text_counts(spark):
    """Made-up texts: 50 of 25,000 have a letter of their own, 20 others are long and unlike all."""
    columns, letters = "doc_id long, text string, lang string", [chr(0x4E00 + i) for i in range(50)]
    common = spark.range(50, 25_000).selectExpr("id doc_id", "'a' text", "'zh' lang")
    rare = spark.createDataFrame([(i, c, "zh") for i, c in enumerate(letters)], columns)
    profiles = language_id.learn_profiles(common.unionByName(rare))
    assert all(profiles.identify(c)[1] > 0 for c in letters)
    long = spark.createDataFrame([(30_000 + i, "b" * 700, "zh") for i in range(20)], columns)
    known = language_id.learn_known_languages(common.unionByName(long), profiles)
    assert known.accepts("a") and known.accepts("c" * 700) and not known.accepts("c")


def test_grams_keep_to_words():
    codes = language_id.gram_codes("a b")
    assert len(codes) == len("ab") + len(["_a", "a_", "_b", "b_"]) + len(["_a_", "_b_"])


@pytest.fixture(scope="module")
def model():
    """Made-up insults with full weight."""
    return toxicity.ToxicityModel({"fool": 1.0}, {"bloch": 1.0})


@pytest.mark.parametrize("text, kinds", [
    ("what a fool", ["i"]),
    ("you are a fool", ["i+"]),
    ("he is not a fool", ["i+-"]),
    ("no fool here", ["i-"]),
    ("someone said fool", ["iq"]),
    ("she said you are a fool", ["i+q"]),
    ("he said no. fool", ["i"]),
    ("i will kill you", ["h+"]),
    ("i will kill time", []),
    ("you can kill time", []),
    ("ich werde dich umbringen", ["h+"]),
    ("ich werde dich nicht umbringen", ["h+-"]),
    ("umbringen werde ich dich", ["h+"]),
    ("ich werde sie töten", ["h+"]),
    ("sie wollen zeit töten", []),
    ("je vais te tuer", ["h+"]),
    ("je vais t'étrangler", ["h+"]),
    ("je vais les frapper", ["h+"]),
    ("vous voulez tuer le temps", []),
    ("te voy a matar", ["h+"]),
    ("voy a matarte", ["h+"]),
    ("la idea es matar el tiempo", []),
    ("i don’t want to hurt you", ["h+-"]),
    ("no quiero matarte", ["h+-"]),
    ("je ne veux pas te frapper", ["h+-"]),
    ("the fall could hurt you", ["h+?"]),
    ("der sturz könnte dich töten", ["h+?"]),
    ("la chute pourrait te tuer", ["h+?"]),
    ("la caída podría matarte", ["h+?"]),
    ("i could kill you", ["h+"]),
    ("könnte ich dich töten", ["h+"]),
    ("te mataré", ["h+"]),
    ("he killed her", []),
    ("a blochter", ["i"]),
    ("", []),
    (None, []),
])
def test_matches_depend_on_the_clause(model, text, kinds):
    assert [k for k, _ in model.matches(text)] == kinds


def test_scores_follow_the_context(model):
    assert model.score("you are a fool") > model.score("what a fool") > model.score("not a fool")
    assert model.score(None) == model.score("") == model.score("a fine day") < 0.5
    assert 0 <= model.score("you fool! " * 20_000) <= 1


def test_only_announced_harm_is_a_threat(model):
    """Made-up sentences that deny, warn of or tell of harm, and threats."""
    for text in ("it didn't hurt them", "I won't hurt you", "I don’t want to hurt you", "he killed her",
                 "The fall could hurt you, so wear a helmet.", "Ich will dich nicht verprügeln.",
                 "Je ne vais pas te frapper.", "No te voy a golpear.", "Bleach can kill you. " * 50):
        assert model.score(text) < 0.5, text
    for text in ("I will hurt you", "Ich werde dich töten", "Je vais te frapper", "Te voy a golpear"):
        assert model.score(text) > 0.5, text


def test_grammar_equals_plain_search(model):
    """Random tags: each match follows from the distances to the words around it."""
    draw, grammar = random.Random(5), toxicity.clause_grammar()

    def near(tags, at, wanted, reach):
        return any(tag in wanted for tag in tags[max(at - reach, 0):at])

    for _ in range(3_000):
        tags = "".join(draw.choices("itnroo", k=draw.randint(0, 14)))
        want = ["i" + "+" * near(tags, at, "t", 4) + "-" * near(tags, at, "n", 3) + "q" * ("r" in tags[:at])
                for at, tag in enumerate(tags) if tag == "i"]
        assert [out for out in grammar.rewrite(tags) if out[0] == "i"] == want, tags


def test_learning_ignores_copies(spark):
    """Made-up texts: "zorg" insults in many contexts, "krill" in copies of one text."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    plain = lambda n: [draw.choice(words) for _ in range(n)]
    rows = [(i, " ".join(plain(20)), 0) for i in range(300)]
    rows += [(300 + i, " ".join([*plain(8), "zorg", *plain(8)]), 1) for i in range(60)]
    copy = " ".join([*plain(9), "krill", *plain(5), "zorg"])
    rows += [(400 + i, copy, 1) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = toxicity.learn_toxicity(table.drop("toxic"), table.drop("text"))
    assert set(learned.words) == {"zorg"}
    scores = toxicity.score_toxicity(table, learned).withColumn("toxic", F.col("score") >= 0.5)
    assert scores.where("toxic").count() == 120
    assert toxicity.learn_toxicity(table, table.limit(0)).words == {}


def test_every_label_counts(spark):
    """Made-up texts: "zorg" insults in each of the few toxic ones."""
    draw = random.Random(4)
    toxic = [(i, f"w{draw.random()} zorg w{draw.random()}", 1) for i in range(60)]
    table = spark.range(60, 20_060).selectExpr("id doc_id", "'plain words' text", "0 toxic").unionByName(
        spark.createDataFrame(toxic, "doc_id long, text string, toxic int"))
    learned = toxicity.learn_toxicity(table.drop("toxic"), table.drop("text"))
    assert set(learned.words) == {"zorg"}
    assert learned.chances[toxicity.NO_MATCH] == pytest.approx(4 * 0.05 / (20_000 + 4), rel=1e-9)


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = jobs.score_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) / len(toxic) > 0.8
    assert sum(r.predicted for r in rows if not r.toxic) / (len(rows) - len(toxic)) < 0.02


def test_texts_without_a_label_stay_in_place(spark):
    """Only labelled documents' texts, and few others, are handed to the join with labels."""
    docs = spark.range(20_000).selectExpr("id * 7919 - 5 doc_id", "concat('Größe 😀 ', id) text")
    known = docs.where("text like '%7'").selectExpr("cast(doc_id as int) doc_id", "0 toxic")
    packed = toxicity._packed_texts(docs, known, 2_000)
    assert packed.join(known, "doc_id").count() == 2_000 <= packed.count() < 4_000
    row = packed.join(known, "doc_id").orderBy("doc_id").first()
    assert list(toxicity._texts(pa.RecordBatch.from_pylist([row.asDict()]))) == ["Größe 😀 7"]
