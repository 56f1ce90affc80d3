"""The whole pipeline on a small corpus."""

import base64
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "language", "near duplicates", "packing"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema
        assert 0.5 * docs.count() < kept.count() <= docs.count()
    pieces = corpus_pipeline.run(spark, folder)
    assert 0 < pieces.select("doc_id").distinct().count() <= docs.count()


def test_only_texts_of_learned_languages_stay(spark, data_dir):
    """Letter noise and encoded data are made up; the other texts are in languages without labels."""
    folder = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    draw = random.Random(8)
    foreign = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n)) for n in (80, 400, 9_000)]
    foreign += [base64.b64encode(draw.randbytes(n)).decode() for n in (90, 3_000)]
    foreign += ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
                "Все люди рождаются свободными и равными в своем достоинстве и правах.", "123 !?", None]
    clean = ["The end.", "Oui.", "All human beings are born free and equal in dignity and rights.",
             "Alle Menschen sind frei und gleich an Würde und Rechten geboren."]
    added = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(foreign + clean)], "doc_id long, text string")
    kept = corpus_pipeline.drop_unknown_language(spark, docs.unionByName(added, allowMissingColumns=True), folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {i for i in ids if i < 0} == {-1 - i for i in range(len(foreign), len(foreign + clean))}
    assert len([i for i in ids if i >= 0]) == docs.count()


def test_documents_stay_when_no_language_is_labelled(spark, documents):
    docs = documents(["The end.", "Все люди", None, "", "123 !?"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.drop_unknown_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
