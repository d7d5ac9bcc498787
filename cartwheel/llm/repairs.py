r"""Repair of conversations whose turns are missing, blank, doubled, cut off or given to the wrong speaker.

A repaired conversation is empty, or pairs of a user's and an assistant's turn
after at most one system turn. Each row is kept, given to another role or
deleted, and empty turns are inserted, at the least total cost. Among equally
cheap repairs the one whose edits' initials sort first is taken.

What an edit costs depends on the row's role and fault and on one of four
states: what the repaired turns end with so far. A row is therefore one symbol
with a 4 x 4 table of costs (min-plus algebra), and n equal rows in a run are its
n-th power, put together from cached powers of two. Runs are passed from the
last to the first to find the least costs, and then forward to choose the edits.

Conversations are cut into segments of rows. Segments of one conversation
exchange their tables and end states only, so one of any length is shared out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import text_slices
from cartwheel.llm.places import matched, with_places
from cartwheel.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
SPACES = " \t\n\x0b\x0c\r"
SEGMENT_ROWS = 4096

# States: nothing yet, and after a system, user or assistant turn. Each has one role that may always follow.
START, STATES = 0, range(4)
EXPECTED = ("u", "u", "a", "u")
AFTER = {"s": 1, "u": 2, "a": 3}
NEVER = 1 << 40
# Symbols are the role's initial (o for others), as a capital if the text is cut off; blank and repeated rows are x.
GONE = "x"


def _after(state: int, role: str) -> int | None:
    """The state after a turn of this role, or None if it may not follow."""
    return AFTER[role] if role == EXPECTED[state] or (state, role) == (START, "s") else None


def _edits(symbol: str, state: int) -> list[tuple[str, str, int, int]]:
    """What can be done with a row: edit, role, cost and next state, in the order of the initials."""
    edits = [(DELETE, "", COSTS[DELETE], state)]
    if symbol != GONE:
        role, more = symbol.lower(), TRUNCATED_COST * symbol.isupper()
        if (after := _after(state, role)) is not None:
            edits.append((KEEP, role, COSTS[KEEP] + more, after))
        edits.append((REROLE, EXPECTED[state], COSTS[REROLE] + more, AFTER[EXPECTED[state]]))
    return edits


def _insert(state: int) -> int:
    return AFTER[EXPECTED[state]]


# Least cost from each state to a complete conversation after the last row; a start without turns is complete.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def _apply(table: tuple, costs: tuple) -> tuple:
    return tuple(min(cost + rest for cost, rest in zip(row, costs)) for row in table)


@lru_cache(maxsize=1024)
def _power(symbol: str, exponent: int) -> tuple:
    """Least costs from state to state over 2^exponent rows of this symbol, with any inserts before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        columns = [_apply(half, column) for column in zip(*half)]
        return tuple(zip(*columns))
    table = []
    for start in STATES:
        least, state, spent = [NEVER] * 4, start, 0
        for _ in STATES:
            for _, _, cost, after in _edits(symbol, state):
                least[after] = min(least[after], spent + cost)
            state, spent = _insert(state), spent + COSTS[INSERT]
        table.append(tuple(least))
    return tuple(table)


def _costs_before(symbol: str, rows: int, costs: tuple) -> tuple:
    """Least costs before a run from those after it."""
    for exponent in range(rows.bit_length()):
        if rows >> exponent & 1:
            costs = _apply(_power(symbol, exponent), costs)
    return costs


@lru_cache(maxsize=100_000)
def _run_edits(symbol: str, rows: int, costs: tuple, state: int) -> tuple[tuple, int]:
    """The run's edits as (row, edit, role), and the state after it, given the costs after it."""
    later = [costs]
    for _ in range(rows):
        later.append(_apply(_power(symbol, 0), later[-1]))
    chosen = []
    for row in range(rows):
        now, after = later[rows - row], later[rows - row - 1]
        while True:
            options = [(edit, role, next_state) for edit, role, cost, next_state in _edits(symbol, state)
                       if cost + after[next_state] == now[state]]
            if COSTS[INSERT] + now[_insert(state)] == now[state]:
                options.append((INSERT, EXPECTED[state], _insert(state)))
            edit, role, state = min(options)
            chosen.append((row, edit, role))
            if edit != INSERT:
                break
    return tuple(chosen), state


def _runs(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(run))) for symbol, run in groupby(symbols)]


def segment_table(symbols: str) -> list[int]:
    """Least costs from state to state over a segment, by columns."""
    columns = []
    for end in STATES:
        costs = tuple(0 if state == end else NEVER for state in STATES)
        for symbol, rows in reversed(_runs(symbols)):
            costs = _costs_before(symbol, rows, costs)
        columns += costs
    return columns


def segment_edits(symbols: str, costs: tuple, state: int) -> tuple[list[tuple[int, str, str]], int]:
    """The segment's edits as (row, edit, role) and the state after it, from the costs after it and the state before."""
    later, runs = [tuple(costs)], _runs(symbols)
    for symbol, rows in reversed(runs):
        later.append(_costs_before(symbol, rows, later[-1]))
    chosen, start = [], 0
    for (symbol, rows), after in zip(runs, reversed(later[:-1])):
        # Only differences count, so that equal runs are found again.
        edits, state = _run_edits(symbol, rows, tuple(c - min(after) for c in after), state)
        chosen += [(start + row, edit, role) for row, edit, role in edits]
        start += rows
    return chosen, state


def _costs_after(key: tuple, segments: pd.DataFrame) -> pd.DataFrame:
    """For the segments of one conversation: least costs after each."""
    segments, costs, found = segments.sort_values("segment", ascending=False), END, []
    for table in segments["costs"]:
        found.append(costs)
        costs = _apply(tuple(zip(*(table[i : i + 4] for i in range(0, 16, 4)))), costs)
    return segments[["conv_id", "segment"]].assign(after=[list(c) for c in found])


def _states_before(key: tuple, segments: pd.DataFrame) -> pd.DataFrame:
    """For the segments of one conversation: the state before each."""
    segments, state, found = segments.sort_values("segment"), START, []
    for ends in segments["ends"]:
        found.append(state)
        state = ends[state]
    return segments[["conv_id", "segment"]].assign(state=found)


def _chosen_edits(segments: DataFrame, segment_rows: int) -> DataFrame:
    """conv_id, place, step, edit and new role of every edit; inserts stand before the row at their place."""
    long = segments.filter(F.col("places") > segment_rows)

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["conv_id", "segment"]].assign(costs=[segment_table(s) for s in batch["symbols"]])

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[segment_edits(s, tuple(c), state)[1] for state in STATES] for s, c in zip(batch["symbols"], batch["after"])]
            yield batch[["conv_id", "segment"]].assign(ends=found)

    keys = "conv_id string, segment long"
    costs = long.mapInPandas(tables, f"{keys}, costs array<long>").groupBy("conv_id").applyInPandas(_costs_after, f"{keys}, after array<long>")
    long = cut_lineage(matched(long, costs, ["conv_id", "segment"]))
    states = long.mapInPandas(ends, f"{keys}, ends array<int>").groupBy("conv_id").applyInPandas(_states_before, f"{keys}, state int")
    long = matched(long, states, ["conv_id", "segment"])
    short = segments.filter(F.col("places") <= segment_rows).withColumns({"after": F.lit(list(END)).cast("array<long>"), "state": F.lit(START)})

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, segment, places, symbols, after, state in batch.itertuples(index=False):
                first, step, last = segment * segment_rows, 0, -1
                edits, state = segment_edits(symbols, tuple(after), state)
                while first + len(symbols) == places and END[state]:
                    edits.append((len(symbols), INSERT, EXPECTED[state]))
                    state = _insert(state)
                for row, edit, role in edits:
                    step, last = (step + 1 if row == last else 0), row
                    rows.append((conv, first + row, step, edit, role))
            yield pd.DataFrame(rows, columns=["conv_id", "place", "step", "edit", "new_role"])

    columns = ["conv_id", "segment", "places", "symbols", "after", "state"]
    return short.select(*columns).union(long.select(*columns)).mapInPandas(
        choose, "conv_id string, place long, step int, edit string, new_role string")


def repair_turns(turns: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Every edit of the repair of conversations given as rows of conv_id, turn, role and text.

    Rows go by turn (nulls first), then role and text; other columns are left out.
    A null role or text is read as one space. A row's first fault counts:
    ``blank`` without a character but white space, ``duplicate`` if role and text
    came before in the conversation, ``truncated`` without ``.``, ``!`` or ``?`` at
    the end. Blank and duplicate rows are deleted.

    Returns conv_id as text, place and step (the edits' order), edit, role and text after
    it (null if deleted), and turn, old_role and fault of the row (null if inserted).
    """
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = cut_lineage(with_places(rows, ["conv_id"], ["turn", "role", "text"]))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    marked = rows.select("conv_id", "place", "places", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), F.sha2("text", 256).alias("said"), "role")
    firsts = marked.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    faults = matched(marked, firsts, ["conv_id", "place"], "left").select("conv_id", "place", "places", "initial", fault.alias("fault"))
    faults = cut_lineage(faults)

    role = F.when(F.col("initial").isin(*AFTER), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNotNull(), GONE).otherwise(role)
    symbols = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol")))), lambda s: s["symbol"]), "")
    segments = faults.groupBy("conv_id", F.floor(F.col("place") / segment_rows).alias("segment"), "places").agg(symbols.alias("symbols"))
    edits = cut_lineage(_chosen_edits(cut_lineage(segments), segment_rows))

    names = F.when(F.col("new_role") == "u", "user").otherwise("assistant")
    told = matched(rows.select("conv_id", "place", "turn", "role", "text"), faults.select("conv_id", "place", "fault"), ["conv_id", "place"])
    own = matched(told.withColumnRenamed("role", "old_role"), edits.filter(F.col("edit") != INSERT), ["conv_id", "place"])
    kept = F.col("edit") != DELETE
    own = own.select("conv_id", "place", "step", "edit", F.when(F.col("edit") == REROLE, names).when(kept, F.col("old_role")).alias("role"),
                     F.when(kept, F.col("text")).alias("text"), "turn", "old_role", "fault")
    inserted = edits.filter(F.col("edit") == INSERT).select("conv_id", "place", "step", "edit", names.alias("role"), F.lit("").alias("text"))
    return own.unionByName(inserted, allowMissingColumns=True)


LEGAL_PAIRS = {"su", "ua", "au"}
DIGESTS = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class _Digest:
    """Counts and hash of one conversation, whose edits are added in order."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.initial, self.hash, self.empty = [], None, sha256(), True

    def add(self, edit, role, text, turn, old_role, fault) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if role is not None:
            self.hash.update((f"{role}:{text}" if self.empty else f"\n{role}:{text}").encode())
            self.empty = False
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.illegal += self.initial is not None and self.initial + old_role[:1] not in LEGAL_PAIRS
        self.initial = old_role[:1]

    def row(self, conv_id) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def repair_digests(edits: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, what its repair cost, and a hash of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring rows whose roles don't follow each other, and
    ``audit`` lists the edits' initials. The hash covers ``role:text`` of the
    repaired turns, joined by line feeds. It has to read a conversation in order, so
    its edits stream through one task, which holds the audit and no texts.
    """
    columns = ["conv_id", "edit", "role", "text", "turn", "old_role", "fault"]
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(*columns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        schema = pa.schema([(c.split()[0], pa.int64() if c.split()[1] == "long" else pa.string()) for c in DIGESTS.split(", ")])
        for batch in text_slices(batches, columns.index("text")):
            done = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv_id != now:
                    if state is not None:
                        done.append(state.row(now))
                    now, state = conv_id, _Digest()
                state.add(*edit)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * len(schema), schema)], schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(state.row(now), schema)], schema=schema)

    return ordered.mapInArrow(digest, DIGESTS)
