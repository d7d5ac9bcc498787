import os

import sentencepiece

import corpus_pipeline
from cartwheel.llm.pieces import default_model
from tests.conftest import data_root


def test_stages_take_effect_and_keep_the_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    filler = " ".join(f"word{i}" for i in range(60))
    # Made-up rows: no letters, an address, a near copy of it.
    added = [(10**6, "12 34", "en", "src0", 5), (10**6 + 1, f"{filler} write to a@b.co", "en", "src0", 1),
             (10**6 + 2, f"{filler} write to a@b.com", "en", "src0", 1), (10**6 + 3, None, None, None, None)]
    docs = docs.unionByName(spark.createDataFrame(added, docs.schema)).cache()
    last = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        last = spark.createDataFrame(stage(spark, last, folder).collect(), docs.schema)
        assert 0 < last.count() <= docs.count()
        kept = {r.doc_id: r for r in last.filter("doc_id >= 1000000").collect()}
        assert 10**6 not in kept and 10**6 + 3 not in kept
        if name != "language ID":
            assert 10**6 + 2 not in kept
        if name == "PII":
            assert kept[10**6 + 1].text == f"{filler} write to <email>" and kept[10**6 + 1].n_chars == len(filler) + 17
    texts = {r.doc_id: r.text for r in last.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    encoded = corpus_pipeline.STAGES[-1][1](spark, last, folder).collect()
    assert {r.doc_id: r.ids for r in encoded} == {i: library.encode(text) for i, text in texts.items()}


def test_one_of_repeated_rows_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, 1)] * 3 + [(2, text + " more", 1)] * 2 + [(3, "alone", 1), (4, "twice", 1), (4, "twice", 1), (5, None, 1), (5, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    got = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [1, 3, 4, 5]
