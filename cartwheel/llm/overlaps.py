"""Exact Jaccard join of documents on word n-grams by partitioning the universe of n-grams.

Two sets that are similar enough differ in at most H elements. Hashing all
elements into H + 1 segments therefore leaves one segment in which the sets
are equal (pigeonhole), so equal segments are the only candidates. H grows with
the set size, so sets are handled in size bands.

Many unlike sets would agree in having an empty segment, so only segments with
elements are indexed. With S more segments, similar sets agree in S + 1 of them,
so two sets can only miss each other if both have more than S empty segments. Such
sets are few; they also index their first elements in the order of the hash, of which
similar sets always share one. For small sets, a cost estimate for the corpus
decides whether two neighbouring segments share an index entry that also holds
its one-deletion neighbourhood, which covers two differences instead of one.

Candidates are verified on the whole sets. A group of near copies would have a
number of pairs that grows with its square, so links are found in two steps:
each segment's members are first verified against one hub, the member that
shares most segments; then only pairs that the hub did not connect are tried,
after an exact lower bound of their difference has left out most of them. No
link that joins two components is missed.

A common line puts many unlike sets into one segment's entry. Where similar sets
share several entries, each set can do without its most frequent ones, one less
than are shared for certain: the rarest entry that two similar sets share always stays.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import table, text_slices, texts_of
from cartwheel.llm.components import connected_components
from cartwheel.session import cut_lineage, without_leftovers

# Parity words per document: bit i says whether an odd number of elements hashes to i.
PARITIES = [f"p{i}" for i in range(8)]
PARITY_BITS = 512
REMEMBERED_WORDS = 400_000
# Rows of one or two numbers up to this many are broadcast; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
# Entries of a node before each one in which pairs are looked for, so that a pair in many entries is not tried in all.
EARLIER_ENTRIES = 8
# Documents on each side of a cell of pairs that are verified together.
CELL_DOCUMENTS = 256
# Cost of one chance candidate against one index entry, times the share of documents in a size band.
CANDIDATE_COST = 1e-4


def _mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Sets of hashed word n-grams. Words are split at ASCII white space, with A-Z lower-cased."""

    def __init__(self, width: int):
        self.width = width
        self.words: dict[bytes, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        """Sorted distinct n-grams; a shorter text is one n-gram, a text without words none."""
        words = text.encode().lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        known = self.words
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.array([known[w] for w in words], dtype=np.uint64)
        width = min(self.width, len(codes))
        grams = np.full(len(codes) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + codes[i : len(codes) - width + 1 + i])
        return np.unique(grams)


@dataclass(frozen=True)
class Partition:
    """How sets are split for one similarity (in percent) and number of documents."""

    percent: int
    documents: int

    @cache
    def bands(self) -> list[int]:
        """Upper sizes of the bands, each about two similarity steps wide."""
        uppers = [1]
        while uppers[-1] < 1 << 40:
            uppers.append(max(uppers[-1] + 1, int(uppers[-1] * (100 / self.percent) ** 2)))
        return uppers

    def differences(self, upper: int) -> int:
        """Most elements in which two similar sets of at most this size differ."""
        return 2 * upper * (100 - self.percent) // (100 + self.percent)

    @cache
    def spare(self, upper: int) -> int:
        """Segments beyond those that the differences ask for: about as many as are empty in most sets."""
        needed = self.differences(upper) + 1
        for spare in range(1, needed + 1):
            # The smallest set that looks for partners in the band has the most empty segments.
            load = upper * (self.percent / 100) ** 3 / (needed + spare)
            empty = (needed + spare) * math.exp(-load)
            if spare >= empty + math.sqrt(empty):
                return spare
        return 0

    @cache
    def doubled(self, upper: int) -> bool:
        """Whether index entries of two segments with their one-deletion neighbourhoods cost less in this band."""
        if self.spare(upper) or self.differences(upper) == 0:
            return False
        load = upper / (self.differences(upper) + 1) * 0.85
        chance = CANDIDATE_COST * self.documents
        single = 2 * (1 + chance * math.exp(-load))
        return (1 + 2 * load) * (1 + chance * math.exp(-2 * load)) < single

    def entries(self, grams: np.ndarray) -> np.ndarray:
        """Index entries of a set: those of its own band, and of each band that a similar larger set may be in."""
        return self.counted_entries(grams)[0]

    def counted_entries(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index entries of a set, and for each how many of its band's entries every similar set shares at least."""
        most = len(grams) * 100 // self.percent
        uppers = self.bands()
        out, least, missed = [], [], False
        values = _mix(grams + np.uint64(1))
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
        for band in range(bisect_left(uppers, len(grams)), bisect_left(uppers, most) + 1):
            spare = self.spare(uppers[band])
            segments = self.differences(uppers[band]) + 1 + spare
            # Segments are ranges of the hash, so a sorted set lies in them one after the other.
            at = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            edges = np.searchsorted(at, np.arange(segments + 1, dtype=np.uint64))
            numbers = np.arange(segments, dtype=np.uint64)
            seed = np.uint64((band + 1) << 40)
            if self.doubled(uppers[band]):
                pairs = segments // 2
                wide = edges[: 2 * pairs + 1 : 2]
                sizes = np.diff(wide)
                totals = sums[wide[1:]] - sums[wide[:-1]]
                owner = np.repeat(np.arange(pairs), sizes)
                rest = sizes[owner] > 1
                out.append(_mix(seed + numbers[:pairs] + _mix(totals + np.uint64(2)))[sizes > 0])
                out.append(_mix(seed + numbers[owner] + _mix(totals[owner] - values[: wide[-1]] + np.uint64(2)))[rest])
                missed |= bool((sizes < 2).any())
                edges, numbers = edges[2 * pairs :], numbers[2 * pairs :]
            totals = sums[edges[1:]] - sums[edges[:-1]]
            full = np.diff(edges) > 0
            empty = int(len(full) - full.sum())
            missed |= empty > spare
            out.append(_mix(seed + numbers[full] + _mix(totals[full] + np.uint64(3))))
            least += [1] * (len(out) - len(least) - 1) + [max(1, spare + 1 - empty)]
        if missed:
            first = len(grams) - -(-len(grams) * self.percent // 100) + 1
            out.append(_mix(values[:first] + np.uint64(4)))
            least.append(1)
        entries, at = np.unique(np.concatenate(out), return_index=True)
        return entries, np.repeat(np.array(least, dtype=np.int32), [len(o) for o in out])[at]


def _parities(grams: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``bits`` hash values (a power of two) an odd number of elements has, in words of 64 bits."""
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _described(documents: DataFrame, width: int) -> DataFrame:
    """id, size, set fingerprint (null for no words) and parity words of each document.

    A set of more than ``PARITY_BITS`` elements, for which the words say little,
    also gets ``odd``: parities in a list of at least one bit per element.
    """
    shingle = Shingler(width)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            sizes, prints, parities, longer = [], [], [], []
            for text in texts_of(batch, 1):
                grams = shingle(text)
                sizes.append(len(grams))
                prints.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                parities.append(_parities(grams, PARITY_BITS))
                longer.append(_parities(grams, 1 << (len(grams) - 1).bit_length()) if len(grams) > PARITY_BITS else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 *(pa.array(column) for column in np.array(parities).T.copy()), pa.array(longer, pa.list_(pa.int64()))],
                ["id", "size", "print", *PARITIES, "odd"])

    words = ", ".join(f"{p} long" for p in PARITIES)
    return documents.select("doc_id", "text").mapInArrow(rows, f"id long, size long, print binary, {words}, odd array<long>")


def _indexed(documents: DataFrame, width: int, partition: Partition) -> DataFrame:
    """id, entry and least: a row for each index entry of each document.

    Texts are read again for this, since the entries take more room than the texts.
    """
    shingle = Shingler(width)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            entries, least = zip(*(
                partition.counted_entries(grams) if len(grams := shingle(text)) else (grams, np.zeros(0, dtype=np.int32)) for text in texts_of(batch, 1)))
            ids = np.repeat(batch.column(0).to_numpy(), [len(e) for e in entries])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(least))], ["id", "entry", "least"])

    return documents.select("doc_id", "text").mapInArrow(rows, "id long, entry long, least int")


def _rare(shared: DataFrame) -> DataFrame:
    """The rows (id, entry, least, n) without each document's most frequent entries, one less than ``least``.

    Of the entries that two similar documents share, the rarest is so kept by both.
    """
    frequent = Window.partitionBy("id", "least").orderBy(F.desc("n"), "entry")
    return shared.withColumn("_place", F.row_number().over(frequent)).filter("_place >= least").drop("_place")


def _untried(members: DataFrame) -> DataFrame:
    """The rows (entry, node, ...) with ``earlier``, the node's entries just before: a pair that shares one of them is tried there."""
    before = Window.partitionBy("node").orderBy("entry").rowsBetween(-EARLIER_ENTRIES, -1)
    return members.withColumn("earlier", F.collect_list("entry").over(before))


def _small(rows: DataFrame) -> DataFrame:
    """The rows, marked for a broadcast if they are few enough; more are joined by shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows


def _gram_sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """id and n-grams of the documents whose id is listed."""
    ids = _small(ids)
    shingle = Shingler(width)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            grams = [np.sort(shingle(text).view(np.int64)) for text in texts_of(batch, 1)]
            offsets = np.concatenate(([0], np.cumsum([len(g) for g in grams]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(grams))], ["id", "grams"])

    chosen = documents.select("doc_id", "text").join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return chosen.mapInArrow(rows, "id long, grams array<long>")


def _named(rows: DataFrame, side: str) -> DataFrame:
    """The rows as one side of a pair: node becomes the side's name, other columns end in it."""
    return rows.select(*(F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in rows.columns))


def _may_link(percent: int) -> Column:
    """Whether sizes and parity words of the sides a and b allow the similarity; each odd parity is a difference."""
    differ = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES), F.lit(0))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return (small * 100 >= large * percent) & ((small + large) * (100 - percent) >= differ * (100 + percent))


def _close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, size_a, size_b) that the long parity lists allow, which leave few unlike pairs of large sets."""
    odd = sets.filter("odd IS NOT NULL").groupBy("id").agg(F.first("odd").alias("odd"))

    def folded(odd: Column, other: Column) -> Column:
        # Sizes this close differ in at most one doubling; folding the longer list halves its bits.
        half = F.size(other)
        return F.when(F.size(odd) > half, F.zip_with(
            F.slice(odd, 1, half), F.slice(odd, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(odd)

    one, other = F.col("odd_a"), F.col("odd_b")
    counts = F.zip_with(folded(one, other), folded(other, one), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(counts, F.lit(0), lambda total, count: total + count)
    allowed = (F.col("size_a") + F.col("size_b")) * (100 - percent) >= differ * (100 + percent)
    return pairs.join(odd.toDF("a", "odd_a"), "a", "left").join(odd.toDF("b", "odd_b"), "b", "left").filter(
        F.when(one.isNull() | other.isNull(), True).otherwise(allowed)).select(*pairs.columns)


def _verified(documents: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (hub, a, b) whose whole sets are similar enough, as (a, b).

    Many pairs share their documents, so sets don't travel with each pair: the
    pairs around a hub are cut into cells of a bounded number of documents, and
    each set goes once to every cell that needs it.
    """
    pairs = cut_lineage(pairs.groupBy("a", "b").agg(F.min("hub").alias("hub")))
    sides = pairs.select("hub", F.col("a").alias("id")).union(pairs.select("hub", "b"))
    parts = sides.groupBy("hub").agg(F.ceil(F.approx_count_distinct("id") / CELL_DOCUMENTS).alias("parts"))
    # Only large hubs are cut. They are few, so the pairs around one need not meet in a task to learn it.
    parts = _small(cut_lineage(parts.filter("parts > 1")))
    cut = F.coalesce("parts", F.lit(1))
    cell = F.xxhash64("hub", F.pmod(F.xxhash64("a"), cut), F.pmod(F.xxhash64("b"), cut))
    cells = cut_lineage(pairs.join(parts, "hub", "left").select("a", "b", cell.alias("cell")))
    places = cut_lineage(cells.select("cell", F.col("a").alias("id")).union(cells.select("cell", "b")).distinct())
    # Small cells are checked together.
    tasks = F.lit(1 + places.count() // (4 * CELL_DOCUMENTS))
    grams = cut_lineage(_gram_sets(documents, cut_lineage(places.select("id").distinct()), width))
    sent = places.select("id", F.pmod("cell", tasks).alias("task")).distinct().join(grams, "id")

    def compare(one: pa.Table, other: pa.Table) -> pa.Table:
        lists = other.column("grams").combine_chunks()
        flat, edges = lists.values.to_numpy(), lists.offsets.to_numpy()
        place = {name: i for i, name in enumerate(other.column("id").to_pylist())}
        kept = []
        for a, b in zip(one.column("a").to_pylist(), one.column("b").to_pylist()):
            x, y = (flat[edges[place[side]] : edges[place[side] + 1]] for side in (a, b))
            both = np.sort(np.concatenate((x, y)), kind="stable")  # merges two sorted runs
            common = int((both[1:] == both[:-1]).sum())
            kept.append(common * 100 >= (len(both) - common) * percent)
        return one.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    cells = cells.select("a", "b", F.pmod("cell", tasks).alias("task"))
    return cut_lineage(cells.groupBy("task").cogroup(sent.groupBy("task")).applyInArrow(compare, "a long, b long"))


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links of at least ``percent`` similarity.

    Similarity is the Jaccard index of the documents' sets of ``width``-word
    n-grams. A null text or one without words has no n-grams and links with
    nothing. A doc_id names one text; each repeat of a row gets a row of its own.
    No documents give no rows. Tables written on the way are removed.
    """
    return without_leftovers(documents.sparkSession, lambda: _linked(documents, width, percent))


def _linked(documents: DataFrame, width: int, percent: int) -> DataFrame:
    sets = cut_lineage(_described(documents, width))
    # Equal sets are one node, named by their smallest id.
    nodes = cut_lineage(sets.groupBy(F.coalesce("print", F.col("id").cast("string").cast("binary")).alias("print")).agg(
        F.min("id").alias("node"), F.min_by(F.struct("size", *PARITIES), "id").alias("about")).select("print", "node", "about.*"))
    node_of = sets.filter("size > 0").select("id", "print").join(nodes.select("print", "node"), "print").select("id", "node").distinct()

    # Members of each entry that several documents share, and the hub among them: the one in the fullest entries.
    same = Window.partitionBy("entry")
    copies = _small(cut_lineage(node_of.filter("id != node").select(F.col("id").alias("doc_id"))))
    indexed = _indexed(documents.join(copies, "doc_id", "left_anti"), width, Partition(percent, sets.count()))
    shared = indexed.withColumn("n", F.count("*").over(same)).filter("n > 1")
    members = cut_lineage(_rare(shared.distinct()).select("entry", F.col("id").alias("node"), "n"))
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hub = F.max(F.struct("weight", (-F.col("node")).alias("minus"))).over(same)
    members = cut_lineage(members.join(weights, "node").select("entry", "node", (-hub["minus"]).alias("hub")))

    about = nodes.select("node", "size", *PARITIES)
    to_hub = members.filter("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    close = to_hub.join(_named(about, "a"), "a").join(_named(about, "b"), "b").filter(_may_link(percent))
    close = _close_pairs(close.select("a", "b", "size_a", "size_b"), sets, percent)
    links = _verified(documents, close.select(F.col("a").alias("hub"), "a", "b"), width, percent)
    groups = connected_components(links)

    # Entries whose members the hubs did not all connect: try their pairs across components.
    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = grouped.withColumns({"least": F.min("component").over(same), "most": F.max("component").over(same)}).filter("least != most")
    open_ = cut_lineage(_untried(open_.select("entry", "node", "hub", "component")).join(about, "node"))
    one, other = _named(open_, "a"), _named(open_, "b")
    across = one.join(other, (F.col("entry_a") == F.col("entry_b")) & (F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
                      & (F.col("a") != F.col("hub_a")) & (F.col("b") != F.col("hub_a")) & _may_link(percent)
                      & ~F.arrays_overlap("earlier_a", "earlier_b"))
    across = across.groupBy("a", "b", "component_a", "component_b", "size_a", "size_b").agg(F.min("hub_a").alias("hub"))
    across = cut_lineage(_close_pairs(across, sets, percent))
    bridges = _verified(documents, across.select("hub", "a", "b"), width, percent).join(across, ["a", "b"])
    merged = connected_components(bridges.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))

    merged = merged.toDF("component", "whole")
    return sets.select("id", "size").join(node_of, "id", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node", "id")).join(merged, "component", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("whole", "component").alias("component_id"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all ``documents`` that share nine tenths of their three-word shingles."""
    return link_documents(table(spark, data_dir, "documents"), width=3, percent=90)
