"""Small fingerprints of texts whose agreement estimates how much of their word shingles two texts share.

One-permutation MinHash: each shingle is hashed once, the hash's top bits name
one of 256 bins, and each bin keeps its smallest hash. An empty bin copies the
first filled bin on a random path of its own through all bins (optimal
densification), so that the share of equal bins has the Jaccard similarity of
the two sets as its mean. Of each bin four bits are stored, 16 bins to a long.
Bins that differ agree in these bits once in 16 times, which ``likeness`` corrects.

All of it is built from column expressions and reads a text of any length whole.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
BINS = 256
BIN_SHIFT = 56
KEPT_BITS = 4
PER_LONG = 64 // KEPT_BITS
# Bins looked up one by one on an empty bin's path before all filled bins are compared.
TRIES = 32
SPACES = " \t\n\x0b\x0c\r"
# Where each bin's path starts, and its odd stride: an affine path visits each bin once.
_PATHS = [(digest[0], digest[1] | 1) for digest in (sha256(f"bin {i}".encode()).digest() for i in range(BINS))]
# The largest hash of each bin marks the bin as empty. As signed numbers, bins ascend from the smallest long.
_EMPTY = [((i - BINS // 2 + 1) << BIN_SHIFT) - 1 for i in range(BINS)]


def _shingles(codes: Column) -> Column:
    """Hashes of all runs of five words; fewer words are one shingle."""
    last = F.greatest(F.size(codes) - WIDTH, F.lit(0))
    return F.when(codes.isNotNull(), F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(codes, i + j) for j in range(WIDTH)))))


def _filled(minima: Column) -> Column:
    """The bins' values, with empty bins filled from the first filled one on their path."""
    starts, strides = F.lit([start for start, _ in _PATHS]), F.lit([stride for _, stride in _PATHS])
    backwards = F.lit([pow(stride, -1, BINS) for _, stride in _PATHS])

    def value(i: Column) -> Column:
        start, stride, back = F.get(starts, i), F.get(strides, i), F.get(backwards, i)
        tries = (F.get(minima, (start + stride * t).bitwiseAND(BINS - 1)) for t in range(TRIES))
        steps = F.transform(minima, lambda h, j: F.when(h.isNotNull(), F.struct(
            ((j - start + BINS) * back).bitwiseAND(BINS - 1).alias("step"), h.alias("hash"))))
        # Copies are hashed with their bin, so that few shingles don't agree by chance in all bins at once.
        return F.coalesce(F.get(minima, i), F.xxhash64(F.coalesce(*tries, F.array_min(steps)["hash"]), i))

    return F.when(minima.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value))


def _packed(values: Column) -> Column:
    """The low bits of all values, as longs."""
    def pack(i: Column) -> Column:
        part = F.slice(values, i * PER_LONG + 1, F.lit(PER_LONG))
        return F.aggregate(part, F.lit(0).cast("long"), lambda done, v: F.shiftleft(done, KEPT_BITS).bitwiseOR(v.bitwiseAND((1 << KEPT_BITS) - 1)))

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), pack)


def add_fingerprints(texts: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add a packed fingerprint (array of longs) for each text column: {text column: name}.

    Letters' case does not count, and words are split at ASCII white space. Equal
    texts have equal fingerprints. A null text or one without words has an empty one.
    """
    def each(make) -> DataFrame:
        return texts.withColumns({name: make(name, text) for text, name in names.items()})

    # One step per projection, since each reads the last one's result many times. Spark keeps
    # two projections apart only where the later one names the result more than once.
    texts = each(lambda name, text: F.btrim(F.lower(text), F.lit(SPACES)))
    texts = each(lambda name, _: F.when(F.col(name) != "", F.transform(F.split(name, f"[{SPACES}]+"), lambda word: F.xxhash64(word))))
    texts = each(lambda name, _: F.sort_array(F.concat(_shingles(F.col(name)), F.lit(_EMPTY))))
    texts = each(lambda name, _: F.filter(name, lambda h, i: (i == 0) | (
        F.shiftright(h, BIN_SHIFT) != F.shiftright(F.get(F.col(name), i - 1), BIN_SHIFT))))
    texts = each(lambda name, _: F.transform(name, lambda h, i: F.nullif(h, F.get(F.lit(_EMPTY), i))))
    texts = each(lambda name, _: _filled(F.col(name)))
    return each(lambda name, _: F.when(F.col(name).isNotNull(), _packed(F.col(name))).otherwise(F.array().cast("array<bigint>")))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two texts from their packed fingerprints; two empty ones are alike."""
    ones = int("1" * PER_LONG, 16)

    def equal_bins(a: Column, b: Column) -> Column:
        differ = a.bitwiseXOR(b)
        folded = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2)).bitwiseAND(F.lit(ones))
        return PER_LONG - F.bit_count(folded)

    agreed = F.aggregate(F.zip_with(one, other, equal_bins), F.lit(0), lambda total, n: total + n) / BINS
    by_chance = 1 / (1 << KEPT_BITS)
    estimate = F.greatest((agreed - by_chance) / (1 - by_chance), F.lit(0.0))
    return F.when((F.size(one) > 0) & (F.size(other) > 0), estimate).otherwise((F.size(one) == F.size(other)).cast("double"))


def as_text(packed: Column) -> Column:
    """A packed fingerprint as hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda part: F.lpad(F.lower(F.hex(part)), 16, "0")), "")
