"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines over hashed letter n-grams decide one against
one, first between families and then between the languages of the chosen
family. A text's score is the mean of its n-grams' weights, so each distinct
word is scored once and a text sums the scores of its words, however long it
is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.batches import table, text_slices, texts_of

# Languages by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "finnic": ("fi", "et"),
    "baltic": ("lt", "lv"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
UNKNOWN = "und"
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
WORD = re.compile(r"[^\W\d_]+")
# Words remembered by one Python process; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-letter features of ``' word '`` for all words in one array, and how many each word has."""
    points = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], dtype=np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    features, owner, code = [], [], np.zeros(len(points), dtype=np.uint64)
    for n in (1, 2, 3):
        code = code[: len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(n)
        inside = word[: len(code)] == word[n - 1 :]
        mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        features.append((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)[inside])
        owner.append(word[: len(code)][inside])
    order = np.argsort(np.concatenate(owner), kind="stable")
    return np.concatenate(features)[order], np.bincount(np.concatenate(owner), minlength=len(words))


def fit_machine(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine by dual coordinate descent."""
    weights, alpha = np.zeros(rows.shape[1]), np.zeros(len(rows))
    norms = np.maximum((rows * rows).sum(axis=1), 1e-12)
    shuffle = np.random.default_rng(0)
    for _ in range(passes):
        for i in shuffle.permutation(len(rows)):
            new = min(max(alpha[i] - (signs[i] * (rows[i] @ weights) - 1) / norms[i], 0.0), cost)
            if new != alpha[i]:
                weights += (new - alpha[i]) * signs[i] * rows[i]
                alpha[i] = new
    return weights


@dataclass
class LanguageModel:
    """Trained duels. ``weights`` has a column per duel; a positive score speaks for its first side."""

    languages: list[str]
    duels: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray
    rows: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> "LanguageModel":
        names = sorted(set(languages))
        rows = np.zeros((len(texts), FEATURES + 1), dtype=np.float32)
        share = rows[:, :-1]
        for i, text in enumerate(texts):
            words = WORD.findall(text.lower())
            if words:
                features = ngram_features(words)[0]
                share[i] = np.bincount(features, minlength=FEATURES) / len(features)
        scale = 1 / np.sqrt(share.mean(axis=0) + 1e-5) if texts else np.ones(FEATURES)  # rare features count for more
        share *= scale
        rows[:, -1] = 1
        family = [FAMILY_OF.get(x, x) for x in languages]
        duels, machines = [], []
        groups = [(family, sorted(set(family)))]
        groups += [(languages, [x for x in names if FAMILY_OF.get(x, x) == f]) for f in groups[0][1]]
        for labels, sides in groups:
            for one, other in combinations(sides, 2):
                at = [i for i, x in enumerate(labels) if x in (one, other)]
                machines.append(fit_machine(rows[at], np.array([1.0 if labels[i] == one else -1.0 for i in at])))
                duels.append((one, other))
        stacked = np.array(machines).reshape(len(duels), FEATURES + 1).T
        return cls(names, duels, stacked[:-1] * scale[:, None], stacked[-1])

    def _word_scores(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the mean weight of each duel, and whether it has a letter."""
        if self.scores is None or len(self.rows) > REMEMBERED_WORDS:
            self.rows, self.scores = {}, np.zeros((0, len(self.duels) + 2))
        new = list(set(chain.from_iterable(words)).difference(self.rows))
        if new:
            features, counts = ngram_features(new)
            added = np.zeros((len(new), len(self.duels) + 2))
            starts = np.cumsum(counts) - counts
            for duel in range(len(self.duels)):
                added[:, duel] = np.add.reduceat(self.weights[features, duel], starts)
            added[:, -2], added[:, -1] = counts, [any(c.isalpha() for c in w) for w in new]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.concatenate((self.scores, added))
        at = np.array(list(map(self.rows.__getitem__, chain.from_iterable(words))), dtype=np.int64)
        sums = np.zeros((len(words), len(self.duels) + 2))
        full = np.array([len(w) for w in words])
        if len(at):
            starts = (np.cumsum(full) - full)[full > 0]
            sums[full > 0] = np.add.reduceat(self.scores[at], starts, axis=0)
        return sums[:, :-2] / np.maximum(sums[:, -2:-1], 1) + self.bias, sums[:, -1] > 0

    def _winners(self, margins: np.ndarray, sides: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Side with most duels won (then the greater sum of margins), and its smallest margin."""
        won, total = np.zeros((len(margins), len(sides))), np.zeros((len(margins), len(sides)))
        least = np.full((len(margins), len(sides)), np.inf)
        for duel, (one, other) in enumerate(self.duels):
            if one in sides and other in sides:
                for side, margin in ((sides.index(one), margins[:, duel]), (sides.index(other), -margins[:, duel])):
                    won[:, side] += margin > 0
                    total[:, side] += margin
                    least[:, side] = np.minimum(least[:, side], margin)
        best = np.argmax(won + np.tanh(total / 1e3) / 2, axis=1)
        return best, least[np.arange(len(margins)), best]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the logistic of the closest duel's margin."""
        margins, lettered = self._word_scores([WORD.findall(text.lower()) for text in texts])
        families = sorted({FAMILY_OF.get(x, x) for x in self.languages})
        if not families:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        family, least = self._winners(margins, families)
        found = np.full(len(texts), UNKNOWN, dtype=object)
        for number, name in enumerate(families):
            members = [x for x in self.languages if FAMILY_OF.get(x, x) == name]
            at = np.flatnonzero((family == number) & lettered)
            language, margin = self._winners(margins[at], members)
            found[at] = np.array(members, dtype=object)[language]
            least[at] = np.minimum(least[at], margin)
        return found.tolist(), np.where(lettered, 1 / (1 + np.exp(-2 * np.clip(least, -50, 50))), 0.0)


def train(labelled: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit on at most ``per_language`` whole texts of each language, chosen by a hash of doc_id.

    ``labelled`` has doc_id, text and lang; rows without text or lang are left
    out, and repeated rows count once. Without any row, the model knows no language.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = usable.select("doc_id", "lang").distinct()
    chosen = named.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).drop("n")
    rows = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").groupBy("doc_id", "lang").agg(
        F.min("text").alias("text")).orderBy("doc_id", "lang").collect()
    return LanguageModel.fit([r.text for r in rows], [r.lang for r in rows])


def add_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), predicted from the whole text alone.

    A text that is null or has no letter gets ``und`` and score 0. Columns of
    these names that the input already has are replaced. Every row of the input
    gives one row, repeated rows too, and an empty table gives none.
    """
    kept = documents.drop("lang_pred", "score")
    text = kept.columns.index("text")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            languages, scores = model.predict(texts_of(batch, text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], schema.names)

    return kept.mapInArrow(predict, schema)


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by checksum of their id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every whole text of ``documents``, learned from the documents that are not held out."""
    documents = table(spark, data_dir, "documents")
    model = train(documents.filter(~is_held_out()))
    return add_language(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
