"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet in the cluster's shared folder and reads it
back for the next one, so a lost executor never costs more than one stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.batches import table
from cartwheel.llm.language import UNKNOWN, add_language, is_held_out, train
from cartwheel.llm.mixing import mix
from cartwheel.llm.overlaps import link_documents
from cartwheel.llm.personal import redact
from cartwheel.llm.pieces import default_model, encode_documents
from cartwheel.session import cut_lineage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without a letter, which have none, go."""
    model = train(docs.filter(~is_held_out()))
    columns = [F.col("lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns]
    return add_language(docs, model).filter(F.col("lang_pred") != UNKNOWN).select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest id stays.

    Of repeated rows one stays. Only their texts are moved to find it.
    """
    links = cut_lineage(link_documents(docs, width=5, percent=80))
    copies = links.filter("doc_id != component_id").select("doc_id")
    repeated = links.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = docs.join(copies.union(repeated), "doc_id", "left_anti").select(*docs.columns)
    return once.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in texts gives way to its kind; ``n_chars`` follows the new text."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return redact(docs).select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Half of the tokens, with small sources, languages and topics lifted."""
    return mix(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the piece ids of every text."""
    return encode_documents(docs, default_model())


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("PII", redact_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
