"""Personal data in texts: exact patterns plus a linear-chain conditional random field.

The patterns find well-formed email addresses, IP addresses, card numbers and
phone numbers. The random field adds loosely written ones, such as
``jane[at]mail[dot]org`` or ``(644) 555-0142``: it labels tokens by features of
their word shape, is trained from the small labelled table below, and decodes
by Viterbi over numpy batches of token runs. What it finds must still pass the
kind's check of digits, and never overlaps what the patterns found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.batches import table, text_slices, texts_of

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats find the same matches as plain ones here, without retrying them.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9][0-9.]*[0-9]")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")

# Made-up examples; {kind:...} marks personal data. Plain words are never labelled.
LABELLED = """
write to {email:jane[at]mail[dot]org} today
contact {email:bob.lee(at)example(dot)com} for help
mail {email:k_smith[at]post.example.net} or call
ask {email:info(at)shop.example} about it
send it to {email:a.b[@]mail[.]org} please
reach {email:press{at}paper{dot}com} first
host {ip:10[.]0[.]0[.]1} was down
from {ip:192[.]168[.]17[.]4} at night
blocked {ip:203(.)0(.)113(.)9} again
call {phone:(644) 555-0142} now
ring {phone:(020) 7946-0018} at noon
phone {phone:644-555-0142} after six
office {phone:212-555-0199} is open
fax {phone:644.555.0142} works
tel {phone:(0)30 5550-1234} in town
card {card:4111.1111.1111.1111} was used
paid with {card:5500/0000/0000/0004} twice
plain 1234567890123456 number
on 2024-05-06 at 12:30 we met
from 2019 (revised 2021) to now
see [12] and (3) in (a) or [b]
version 1.2.3 and 10.4.2.1 of it
it cost 1,250.00 or 3.50 each
token = "0123abcd4567ef890123abcd4567ef890123abcd" here
password=ab12cd34ef56ab78cd there
key AKIAMD9HKU9VBLCCCCE there
isbn 978-3-16-148410-0 is a book
call f(x) or g(2) and a[i] then
order 555-0163 and item 12-34 left
rows 100 200 300 400 500 were 7
scores 3-1 and 21:19 and 5/8
part no. 12345-678 in box (45)
{phone:+1 (644) 555-0142} is it
mail {email:ann@mail.example.com} too
at 198.51.100.7 it was
the year (1999) and 12 345 678 people
chapter 4.1.2.3.4 says 0.004 of 1e2
set {1,2,3} or (x@y) or user@ home
""".strip().splitlines()

LABELS = ["O", *(f"{mark}-{kind}" for kind in KINDS for mark in "BI")]
# Only tokens with one of these can be part of personal data; all others end a run.
MARK = re.compile(r"[0-9@(\[{]")
SPACES = re.compile(r"\s")


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _is_valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in parts))
    return True


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each well-formed match, leftmost first and not overlapping within a kind."""
    spans = []
    at = text.find("@")
    done = 0
    while at >= 0:
        # Start where the run of local-part characters before the sign starts, not at every character.
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            spans.append((found.start(), 0, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for run in DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            spans += [(run.start() + m.start(), 1, run.start() + m.end()) for m in IP.finditer(run[0]) if _is_valid("ip", m[0])]
    for number, pattern in ((2, CARD), (3, PHONE)):
        spans += [(m.start(), number, m.end()) for m in pattern.finditer(text) if _is_valid(KINDS[number], m[0])]
    return sorted(spans)


def token_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that may hold personal data, as (start, end) positions."""
    runs: list[list[tuple[int, int]]] = []
    at = 0
    while found := MARK.search(text, at):
        start = max(text.rfind(c, at, found.start()) for c in " \n\t\r") + 1 or at
        end = SPACES.search(text, found.end())
        end = end.start() if end else len(text)
        if runs and not text[runs[-1][-1][1] : start].strip():
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        at = end
    return runs


def word_features(token: str) -> list[str]:
    """Features of a token's shape: letter runs become x or X, digit runs keep their length up to 5."""
    core = token.strip(".,;:!?\"'")
    shape = re.sub(r"[A-Z]+", "X", re.sub(r"[^\W\dA-Z_]+", "x", core))
    shape = re.sub(r"[0-9]+", lambda m: "9" * min(len(m[0]), 5), shape)
    kinds = "".join(sorted(set(re.sub(r"[^\W_]", "", shape))))
    sign = "at" if re.search(r"[\[({](?:at|@)[\])}]", core, re.I) else "dot" if re.search(r"[\[({](?:dot|\.)[\])}]", core, re.I) else "none"
    digits = sum(c.isdigit() for c in core)
    return ["bias", f"shape={shape}", f"marks={kinds}", f"sign={sign}", f"digits={min(digits, 17)}", f"letters={bool(re.search('[xX]', shape))}"]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


class ShapeField:
    """A linear-chain conditional random field over token features."""

    def __init__(self, examples: list[str] = LABELLED, steps: int = 400, rate: float = 0.1, penalty: float = 2e-3):
        runs, labels = [], []
        for example in examples:
            text, spans = self._read(example)
            for run in token_runs(text):
                runs.append([word_features(text[a:b]) for a, b in run])
                labels.append([self._label(a, spans) for a, _ in run])
        names = sorted({f for run in runs for token in run for f in token})
        self.index = {name: i for i, name in enumerate(names)}
        self.emission = np.zeros((len(names), len(LABELS)))
        self.transition = np.zeros((len(LABELS) + 1, len(LABELS)))  # the last row starts a run
        # An inside label follows only its own kind.
        self.barred = np.array([[b[0] == "I" and a[1:] != b[1:] for b in LABELS] for a in [*LABELS, "-"]]) * -1e4
        sums = [np.zeros_like(self.emission), np.zeros_like(self.transition)]
        for _ in range(steps):
            for part, gradient, total in zip((self.emission, self.transition), self._gradient(runs, labels), sums):
                gradient += penalty * len(runs) * part
                total += gradient**2
                part -= rate * gradient / np.sqrt(total + 1e-8)

    @staticmethod
    def _read(example: str) -> tuple[str, list[tuple[int, int, str]]]:
        text, spans = "", []
        for piece in re.split(r"(\{(?:email|ip|card|phone):\S.*?\}(?=\s|$))", example):
            if marked := re.fullmatch(r"\{(email|ip|card|phone):(.*)\}", piece):
                spans.append((len(text), len(text) + len(marked[2]), marked[1]))
                piece = marked[2]
            text += piece
        return text, spans

    @staticmethod
    def _label(start: int, spans: list[tuple[int, int, str]]) -> int:
        return next((LABELS.index(("B-" if start == a else "I-") + kind) for a, b, kind in spans if a <= start < b), 0)

    def _scores(self, run: list[list[str]]) -> np.ndarray:
        return np.array([self.emission[[self.index[f] for f in token if f in self.index]].sum(axis=0) for token in run])

    def _gradient(self, runs, labels):
        """Expected minus observed counts of features and transitions."""
        emission, transition = np.zeros_like(self.emission), np.zeros_like(self.transition)
        moves = self.transition + self.barred
        for run, truth in zip(runs, labels):
            scores = self._scores(run)
            forward, backward = [moves[-1] + scores[0]], [np.zeros(len(LABELS))]
            for score in scores[1:]:
                forward.append(_log_sum(forward[-1][:, None] + moves[:-1], 0) + score)
            for score in scores[:0:-1]:
                backward.insert(0, _log_sum(moves[:-1] + score + backward[0], 1))
            total = _log_sum(forward[-1], 0)
            for t, token in enumerate(run):
                surplus = np.exp(forward[t] + backward[t] - total)
                if t:
                    transition[:-1] += np.exp(forward[t - 1][:, None] + moves[:-1] + scores[t] + backward[t] - total)
                else:
                    transition[-1] += surplus
                transition[truth[t - 1] if t else -1, truth[t]] -= 1
                surplus[truth[t]] -= 1
                emission[[self.index[f] for f in token]] += surplus
        return emission, transition

    def decode(self, runs: list[list[list[str]]], batch: int = 2048) -> list[list[int]]:
        """Best label sequence of each run by Viterbi, over batches of runs of similar length."""
        out: list[list[int]] = [[] for _ in runs]
        moves = self.transition + self.barred
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        while order:
            # Longest first; a batch holds a bounded number of padded tokens.
            some, order = order[: (n := max(1, min(batch, 200_000 // len(runs[order[0]])))) ], order[n:]
            lengths = np.array([len(runs[i]) for i in some])
            scores = np.zeros((lengths[0], len(some), len(LABELS)))
            for column, i in enumerate(some):
                scores[: lengths[column], column] = self._scores(runs[i])
            best, back = moves[-1] + scores[0], np.zeros(scores.shape, dtype=np.int8)
            last = np.where((lengths == 1)[:, None], best, 0)
            for t in range(1, lengths[0]):
                through = best[:, :, None] + moves[:-1]
                back[t] = through.argmax(axis=1)
                best = through.max(axis=1) + scores[t]
                last[lengths == t + 1] = best[lengths == t + 1]
            label, rows = last.argmax(axis=1), np.arange(len(some))
            path = np.zeros(scores.shape[:2], dtype=np.int8)
            for t in range(lengths[0] - 1, -1, -1):
                path[t] = label
                label = np.where((t < lengths) & (t > 0), back[t][rows, label], label)
            for column, i in enumerate(some):
                out[i] = path[: lengths[column], column].tolist()
        return out

    def added_spans(self, texts: list[str], known: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
        """Spans per text that the field finds beside the known ones."""
        places = [(i, run) for i, text in enumerate(texts) for run in token_runs(text)]
        labels = self.decode([[word_features(texts[i][a:b]) for a, b in run] for i, run in places])
        added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for (i, run), path in zip(places, labels):
            for t, label in enumerate(path):
                if not LABELS[label].startswith("B-"):
                    continue
                end = t + 1
                while end < len(path) and path[end] == label + 1:
                    end += 1
                start, stop = run[t][0], run[end - 1][1]
                inside = texts[i][start:stop].rstrip(".,;:!?\"'")
                kind, stop = (label - 1) // 2, start + len(inside)
                if _is_valid(KINDS[kind], inside) and not any(a < stop and start < b for a, _, b in known[i]):
                    added[i].append((start, kind, stop))
        return added


def joined(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and positions (code points, end exclusive) of personal data in every whole text.

    ``n_*`` and ``base_sha256`` cover the well-formed matches; ``spans`` also
    has what the random field adds. A null text is empty and has none.
    """
    field = ShapeField()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            texts = texts_of(batch, 1)
            base = [pattern_spans(text) for text in texts]
            more = field.added_spans(texts, base)
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(len(KINDS))]
            digests = pa.array([hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base], pa.string())
            every = pa.array([joined(a + b) for a, b in zip(base, more)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, every],
                                             ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind, e.g. ``<email>``.

    Where spans of two kinds overlap, one mark of the first kind stands for both. Null texts stay null.
    """
    field, column = ShapeField(), documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column):
            texts = batch.column(column).to_pylist()
            given = [text or "" for text in texts]
            base = [pattern_spans(text) for text in given]
            for i, more in enumerate(field.added_spans(given, base)):
                parts, last = [], 0
                for start, kind, end in sorted(base[i] + more):
                    if start >= last:
                        parts += [given[i][last:start], f"<{KINDS[kind]}>"]
                    last = max(last, end)
                if parts:
                    texts[i] = "".join(parts) + given[i][last:]
            columns = list(batch.columns)
            columns[column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(clean, documents.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return find_personal_data(table(spark, data_dir, "documents"))
