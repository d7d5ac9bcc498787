"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic. The cells' weights
are raked: scaled to the target share of each source, then of each language,
then of each topic, again and again until all three agree. Each document is
then kept with its cell's calibrated probability. Everything is built from
DataFrame operations.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import table
from cartwheel.session import cut_lineage

DIMENSIONS = ("source", "lang", "topic")
# Cells up to this number are broadcast to the documents; more are joined by shuffle.
BROADCAST_CELLS = 200_000
# Raking no longer gets closer if four passes leave more than this part of the greatest difference.
STALLED = 0.99


def text_form(text: Column) -> Column:
    """What kind of text it is, a stand-in for topics in a corpus that names none."""
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    return (F.when(count("|") * 50 > size, "table").when(count("#$%&*{}<>=") * 50 > size, "markup")
            .when(size < 500, "note").when(size < 5000, "article").otherwise("long read"))


def word_count(text: Column) -> Column:
    """White space characters plus one, a cheap count of tokens; 0 for null or empty."""
    spaces = F.octet_length(text) - F.octet_length(F.translate(text, " \n\t", ""))
    return F.when(F.length(text) > 0, spaces + 1).otherwise(0).cast("long")


def _target(cells: DataFrame, dimension: str, shares: Mapping[str, float] | None, temper: float) -> DataFrame:
    """Add the target share of the cell's value, made to sum to 1 over the values that occur."""
    same = Window.partitionBy(dimension)
    if shares is None:
        raw = F.pow(F.sum("tokens").over(same), F.lit(temper))
    else:
        raw = F.coalesce(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(dimension)], F.lit(0.0))
    cells = cells.withColumns({"_raw": raw.cast("double"), "_same": F.count("*").over(same)})
    total = F.sum(F.col("_raw") / F.col("_same")).over(Window.partitionBy())
    return cells.withColumn(f"_{dimension}", F.try_divide("_raw", total)).drop("_raw", "_same")


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, temper: float = 0.7,
         tolerance: float = 1e-6) -> DataFrame:
    """Add ``weight``, each cell's share of tokens after raking to the marginal targets.

    ``targets`` gives shares per value for a dimension; a dimension without
    them gets its own token shares raised to ``temper``, which lifts the small
    ones. Cells without tokens are left out. The cells are few (values
    multiplied, not documents) and stay in one partition, so no step shuffles.
    Raking goes on until every marginal is within ``tolerance`` of its target. If
    the targets contradict each other, it stops once it gets no closer, warns,
    and the last dimension's hold.
    """
    cells = cells.filter("tokens > 0").coalesce(1)
    for dimension in DIMENSIONS:
        cells = _target(cells, dimension, (targets or {}).get(dimension), temper)
    cells = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy()))
    before = float("inf")
    while True:
        for _ in range(4):
            for dimension in DIMENSIONS:
                now = F.sum("weight").over(Window.partitionBy(dimension))
                cells = cells.withColumn("weight", F.coalesce(F.try_divide(F.col("weight") * F.col(f"_{dimension}"), now), F.lit(0.0)))
        cells = cut_lineage(cells).coalesce(1)
        off = F.greatest(*(F.abs(F.sum("weight").over(Window.partitionBy(d)) - F.col(f"_{d}")) for d in DIMENSIONS))
        now_off = cells.select(off.alias("off")).agg(F.max("off")).first()[0] or 0
        if now_off < tolerance:
            break
        if now_off > STALLED * before:
            warnings.warn(f"the targets contradict each other: a share is off by {now_off:.2g}", stacklevel=2)
            break
        before = now_off
    return cells.select(*DIMENSIONS, "tokens", "weight")


def calibrate(cells: DataFrame, fraction: float) -> DataFrame:
    """Add ``probability``, in proportion to weight per token, so that ``fraction`` of all tokens is expected.

    No probability exceeds 1: cells that would are kept whole and the others make up for them.
    """
    everything = Window.partitionBy()
    down = Window.orderBy(F.desc("_rate"), *DIMENSIONS).rowsBetween(Window.unboundedPreceding, 0)
    wanted = fraction * F.sum("tokens").over(everything)
    cells = cells.coalesce(1).withColumn("_rate", F.col("weight") / F.col("tokens")).withColumns(
        {"_whole": F.sum("tokens").over(down), "_weight": F.sum("weight").over(down), "_wanted": wanted})
    # Tokens expected at the factor at which this cell, and all with higher rates, are just kept whole.
    reached = F.col("_whole") + F.try_divide(1 - F.col("_weight"), F.col("_rate"))
    full = reached <= F.col("_wanted")
    cells = cells.withColumns({"_kept": F.coalesce(F.max(F.when(full, F.col("_whole"))).over(everything), F.lit(0)),
                               "_used": F.coalesce(F.max(F.when(full, F.col("_weight"))).over(everything), F.lit(0.0))})
    factor = F.try_divide(F.col("_wanted") - F.col("_kept"), F.greatest(1 - F.col("_used"), F.lit(1e-12)))
    probability = F.when(F.col("_whole") <= F.col("_kept"), 1.0).otherwise(F.least(F.lit(1.0), factor * F.col("_rate")))
    return cells.withColumn("probability", probability).select(*DIMENSIONS, "tokens", "weight", "probability")


def mix(documents: DataFrame, topic: Column | None = None, fraction: float = 0.5, seed: int = 17,
        targets: Mapping[str, Mapping[str, float]] | None = None, temper: float = 0.7) -> DataFrame:
    """Sample documents so that token shares meet the targets; adds topic, n_tokens and probability.

    A null source, language or topic counts as empty. Documents without text
    have no tokens to weigh and are not sampled. Whether a document is kept
    depends only on its id, the seed and its probability. Columns of the added
    names that the input already has are replaced.
    """
    topic = text_form(F.col("text")) if topic is None else topic
    sized = documents.withColumns({"topic": topic, "n_tokens": word_count(F.col("text"))}).drop("probability")
    key = [F.coalesce(F.col(d).cast("string"), F.lit("")).alias(d) for d in DIMENSIONS]
    cells = cut_lineage(sized.groupBy(*key).agg(F.sum("n_tokens").alias("tokens")))
    rates = cut_lineage(calibrate(rake(cells, targets, temper), fraction)).select(
        *(F.col(d).alias(f"_{d}") for d in DIMENSIONS), "probability")
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    match = [F.coalesce(F.col(d).cast("string"), F.lit("")) == F.col(f"_{d}") for d in DIMENSIONS]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return sized.join(rates, match).filter((F.col("n_tokens") > 0) & (draw < F.col("probability"))).drop(*(f"_{d}" for d in DIMENSIONS))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the tokens of ``documents``, sampled with small sources, languages and topics lifted."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix(documents).select("doc_id", "source", "lang", "topic", "n_tokens", "probability")
