import os

from pyspark.sql import functions as F

from cartwheel.llm.language import LanguageModel, add_language, document_languages, train
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    out = document_languages(spark, folder).join(truth, "doc_id")
    assert out.count() == truth.count() and out.filter("score < 0 or score > 1").count() == 0
    right = out.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_rows_and_clashing_columns(spark):
    # Made-up sentences in two languages.
    rows = [(i, "the cat and the dog were here", "en") for i in range(5)] + [(i + 5, "der Hund und die Katze waren hier", "de") for i in range(5)]
    model = train(spark.createDataFrame([*rows, (20, None, "en"), (21, "x", None)], "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "123 ²"), (4, "THE DOG and the cat"), (5, "die Katze " * 100_000), (5, "die Katze")]
    frame = spark.createDataFrame([(i, t, "old", 1) for i, t in odd], "doc_id long, text string, lang_pred string, score int")
    got = [(r.doc_id, r.lang_pred) for r in add_language(frame, model).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    assert LanguageModel.fit([], []).predict(["text"])[0] == ["und"]
    assert LanguageModel.fit(["eins"], ["de"]).predict(["zwei"])[0] == ["de"]
    assert add_language(frame.limit(0), model).count() == 0


def test_a_repeated_row_is_learned_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(LanguageModel, "fit", lambda texts, languages: seen.extend(zip(texts, languages)))
    rows = [(1, "the dog", "en")] * 500 + [(2, "der Hund", "de"), (3, "a cat", "en")]
    train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert seen == [("the dog", "en"), ("der Hund", "de"), ("a cat", "en")]
