"""Sharding documents by vector bin packing.

Every group of equal texts is a vector of bytes, tokens and rows. Groups are
placed, largest first, in the shard where the dot product of the vector with
the shard's residual capacity is highest, so the shards fill up evenly in all
three measures and copies stay together. Only a bounded number of vectors is
placed one by one: large groups singly, the rest summed by text length and
hash into bundles, so that bundles differ in their bytes per row and can even
out a shard with many short copies. A group larger than a shard is spread over
several.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.batches import table
from cartwheel.llm.places import with_places
from cartwheel.session import cut_lineage

MEASURES = ("bytes", "tokens", "rows")
# Weight of each measure in the dot product; near-equal bytes matter most.
WEIGHTS = (4.0, 1.0, 1.0)
# Bundles per shard and power of two of the text length (31 at most). A group with a greater share
# than 1 / (4 * BUNDLES_PER_SHARD) of a shard is placed singly, so the driver places at most
# (31 + 3 * 4) * BUNDLES_PER_SHARD vectors per shard, whatever the number of documents.
BUNDLES_PER_SHARD = 64
# Parts per shard's worth of a group that is larger than a shard.
PARTS_PER_SHARD = 8


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each vector (one row per group, one column per measure)."""
    share = vectors / np.maximum(vectors.sum(axis=0), 1)
    residual = np.full((shards, vectors.shape[1]), 1.0 / shards)
    placed = np.zeros(len(vectors), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        placed[i] = best = int(np.argmax(residual @ (share[i] * WEIGHTS)))
        residual[best] -= share[i]
    return placed


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the text's UTF-8 bytes plus 1, so empty rows weigh something;
    a null text counts as empty. ``slot`` numbers a shard's rows from 0
    without gaps, by doc_id. Repeated rows are rows of their own, spread like
    other copies. An empty table gives no rows.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    spaces = F.octet_length(text) - F.octet_length(F.translate(text, " \n", ""))
    sized = cut_lineage(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (spaces + 1).cast("long").alias("tokens"), F.unhex(F.md5(text)).alias("group"),
        F.monotonically_increasing_id().alias("row")))

    totals = sized.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    if not totals[2]:
        return sized.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    groups = sized.groupBy("group").agg(
        F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    share = F.greatest(*(F.col(m) / total for m, total in zip(MEASURES, totals)))
    large = cut_lineage(groups.filter(share > 1 / (4 * shards * BUNDLES_PER_SHARD)).withColumn(
        "parts", F.when(share > 1 / shards, F.ceil(share * shards * PARTS_PER_SHARD)).otherwise(1).cast("int")))
    # A document's vector: its large group and the part of it, or the bundle that its text falls into.
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("row"), "parts")).otherwise(
        F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES_PER_SHARD)) * 32 + F.log2("size").cast("int"))
    single = F.when(F.col("parts").isNotNull(), F.col("group"))
    dealt = sized.join(F.broadcast(large.select("group", "parts")), "group", "left").select(
        "doc_id", "size", "text_crc32", "tokens", F.coalesce(single, F.lit(b"")).alias("single"), part.alias("part"))
    vectors = dealt.groupBy("single", "part").agg(
        F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).orderBy("single", "part").collect()
    placed = place(np.array([[v[m] for m in MEASURES] for v in vectors], dtype=np.float64), shards)
    homes = spark.createDataFrame(
        [(v["single"], v["part"], int(s)) for v, s in zip(vectors, placed)], "single binary, part long, shard int")
    sharded = dealt.join(F.broadcast(homes), ["single", "part"]).select("doc_id", "size", "text_crc32", "shard")
    return with_places(sharded, ["shard"], ["doc_id"]).drop("places").withColumnRenamed("place", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes, named by the law that the packing keeps."""
    return shard_documents(table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
