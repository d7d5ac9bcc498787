"""SentencePiece encoding and decoding with vectorised merge rounds.

Texts are cut into words that no piece crosses. The distinct new words of a
batch become flat numpy arrays of symbols. In each round every word finds the
smallest rank among its adjacent pairs and merges all of that pair's
occurrences, leftmost first; finished words leave the arrays, and the rounds
end when no pair remains. Words already seen by the task's Python process are
looked up.

Supported are BPE models with byte fallback and no text normalisation. A null
or empty text has no ids and decodes to the empty text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.batches import ranges, table, text_slices, texts_of

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
# Words remembered by one Python process; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000


class PieceCodec:
    """Encodes texts to ids and decodes ids to texts with one model's pieces."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(count)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(count)]
        normal = {name: i for i, name in enumerate(names) if not special[i] and not model.is_unused(i)}
        self.first_byte = names.index("<0x00>")
        self.space = normal[SPACE]
        # Runs of spaces have pieces of equal score; they are folded apart from the ranked merges.
        self.space_runs = {len(name): i for name, i in normal.items() if set(name) == {SPACE}}
        merged = sorted((i for name, i in normal.items() if len(name) > 1 and set(name) != {SPACE}),
                        key=lambda i: (-model.get_score(i), i))
        self.piece_of_rank = np.array(merged, dtype=np.int32)
        pairs = {}
        for rank, piece in enumerate(merged):
            name = names[piece]
            for cut in range(1, len(name)):
                left, right = normal.get(name[:cut]), normal.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int32)
        self.char_points = np.array(sorted(ord(name) for name in normal if len(name) == 1), dtype=np.int64)
        self.char_ids = np.array([normal[chr(c)] for c in self.char_points.tolist()], dtype=np.int32)
        # A line feed that occurs in no longer piece ends a word, which keeps the distinct words few.
        apart = "\n" if not any("\n" in name for name in normal) else ""
        self.word_pattern = f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + ("|\n" if apart else "")
        surface = [b"" if model.is_control(i) else bytes([i - self.first_byte]) if model.is_byte(i)
                   else " ⁇ ".encode() if model.is_unknown(i) else names[i].replace(SPACE, " ").encode()
                   for i in range(count)]
        self.surface = np.frombuffer(b"".join(surface), dtype=np.uint8)
        self.surface_lengths = np.array([len(s) for s in surface], dtype=np.int64)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.rows: dict[str, int] = {}
        self.row_ids = np.zeros(0, dtype=np.int32)
        self.row_lengths = np.zeros(0, dtype=np.int64)
        self.row_starts = np.zeros(0, dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each adjacent pair; symbols without a piece are negative and never merge."""
        out = np.full(len(left), NO_PAIR, dtype=np.int32)
        known = np.flatnonzero((left >= 0) & (right >= 0))
        keys = left[known].astype(np.int64) << 32 | right[known]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        out[known[found]] = self.pair_ranks[at[found]]
        return out

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols until no pair remains; returns symbols and word numbers in word order."""
        done_symbols, done_words = [], []
        ranks = np.full(len(symbols), NO_PAIR, dtype=np.int32)
        inside = np.flatnonzero(words[1:] == words[:-1])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.concatenate(([0], np.flatnonzero(words[1:] != words[:-1]) + 1))
            best = np.minimum.reduceat(ranks, starts)
            best = np.repeat(best, np.diff(np.append(starts, len(symbols))))
            live = best != NO_PAIR
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(words[~live])
                symbols, words, ranks, best = symbols[live], words[live], ranks[live], best[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            # Where occurrences overlap (a a a), every second one of the run merges, from the left.
            order = np.arange(len(at))
            new_run = np.concatenate(([True], np.diff(at) > 1))
            at = at[(order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0]
            symbols[at] = self.piece_of_rank[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, words, ranks = symbols[keep], words[keep], ranks[keep]
            at -= np.arange(len(at))
            near = np.zeros(len(symbols) + 1, dtype=bool)
            near[at] = near[at - 1] = True  # position -1 is the spare last one
            changed = np.flatnonzero(near[:-1])
            ranks[changed] = NO_PAIR
            changed = changed[changed < len(symbols) - 1]
            changed = changed[words[changed] == words[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        symbols = np.concatenate(done_symbols) if done_symbols else symbols
        words = np.concatenate(done_words) if done_words else words
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _fold_spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces: equal scores merge from the left, so full pieces come first."""
        longest = max(self.space_runs)
        full, rest = divmod(count, longest)
        parts = [1] * rest
        at = 0
        while at < len(parts) - 1:
            if parts[at] + parts[at + 1] in self.space_runs:
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                at = 0
            else:
                at += 1
        return [self.space_runs[longest]] * full + [self.space_runs[n] for n in parts]

    def _final_ids(self, symbols: list[int]) -> list[int]:
        """Fold a leading run of spaces and spell characters without a piece as UTF-8 bytes."""
        spaces = 0
        while spaces < len(symbols) and symbols[spaces] == self.space:
            spaces += 1
        out = self._fold_spaces(spaces) if spaces > 1 else symbols[:spaces]
        for s in symbols[spaces:]:
            if s >= 0:
                out.append(s)
            else:
                out.extend(self.first_byte + b for b in chr(-1 - s).encode())
        return out

    def _learn(self, new: list[str]) -> None:
        points = np.frombuffer("".join(new).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.char_points, points), len(self.char_points) - 1)
        symbols = np.where(self.char_points[at] == points, self.char_ids[at], -1 - points).astype(np.int32)
        words = np.repeat(np.arange(len(new), dtype=np.int32), [len(w) for w in new])
        symbols, words = self.merge(symbols, words)
        lengths = np.bincount(words, minlength=len(new)).astype(np.int64)
        doubled = np.flatnonzero((symbols[1:] == self.space) & (symbols[:-1] == self.space) & (words[1:] == words[:-1]))
        odd = np.unique(np.concatenate((words[symbols < 0], words[doubled])))
        if len(odd):
            starts = np.cumsum(lengths) - lengths
            parts, last = [], 0
            for w in odd.tolist():
                start, end = int(starts[w]), int(starts[w] + lengths[w])
                ids = np.array(self._final_ids(symbols[start:end].tolist()), dtype=np.int32)
                parts += [symbols[last:start], ids]
                lengths[w], last = len(ids), end
            symbols = np.concatenate([*parts, symbols[last:]])
        for word in new:
            self.rows[word] = len(self.rows)
        self.row_ids = np.concatenate((self.row_ids, symbols))
        self.row_lengths = np.concatenate((self.row_lengths, lengths))
        self.row_starts = np.cumsum(self.row_lengths) - self.row_lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.rows) > REMEMBERED_WORDS:
            self._start_afresh()
        find = re.compile(self.word_pattern).findall
        split = [find(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        rows = self.rows
        new = set(chain.from_iterable(split)).difference(rows)
        if new:
            self._learn(list(new))
        per_text = np.array([len(words) for words in split], dtype=np.int64)
        at = np.array(list(map(rows.__getitem__, chain.from_iterable(split))), dtype=np.int64)
        lengths = self.row_lengths[at]
        ids = self.row_ids[ranges(self.row_starts[at], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(per_text)))]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ``counts`` ids; the space put before a text's first word is taken off."""
        lengths = self.surface_lengths[ids]
        data = self.surface[ranges(self.surface_starts[ids], lengths)].tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
        return [text[1:] if text.startswith(" ") else text for text in texts]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ``ids``, the whole text's piece ids without begin or end marks."""
    codec = PieceCodec(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            ids, counts = codec.encode(texts_of(batch, 1))
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ``text`` of rows holding piece ids; null ids give the empty text."""
    codec = PieceCodec(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = [np.array(ids or [], dtype=np.int32) for ids in part.column(1).to_pylist()]
                texts = codec.decode(np.concatenate(lists), np.array([len(x) for x in lists]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode each whole text, decode its ids again, and return the id count with digests of both.

    ``ids_sha256`` is taken over the decimal ids joined by commas and
    ``decoded_sha256`` over the decoded text, so two runs or two tokenizer
    versions can be compared without storing the ids.
    """
    codec = PieceCodec(model_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = [str(i) for i in range(len(codec.surface_lengths))]
        for batch in text_slices(batches, 1):
            ids, counts = codec.encode(texts_of(batch, 1))
            decoded = [hashlib.sha256(t.encode()).hexdigest() for t in codec.decode(ids, counts)]
            ends = np.concatenate(([0], np.cumsum(counts))).tolist()
            encoded = [hashlib.sha256(",".join([decimal[i] for i in ids[a:b].tolist()]).encode()).hexdigest()
                       for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents`` with the model in the TOKENIZER_DIR folder."""
    return token_digests(table(spark, data_dir, "documents"), default_model())
