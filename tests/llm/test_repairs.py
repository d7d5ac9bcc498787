import random
import re
from hashlib import sha256

import pytest

from cartwheel.llm.repairs import repair_digests, repair_turns

SPACE = " \t\n\x0b\x0c\r"


def best_repair(rows):
    """Cheapest edits by trying them all, one row after the other; keeps the least (cost, audit) for each sequence's end."""
    faults, seen = [], set()
    for role, text in rows:
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    def legal(roles):
        return re.fullmatch("(s?(ua)*u?)?", roles) is not None

    # What follows depends only on the last role, so of equal ends the best is enough.
    ways = {"": (0, "", "", ())}

    def better(found, roles, way):
        key = roles[-1:]
        if legal(roles) and (key not in found or way[:2] < found[key][:2]):
            found[key] = way

    def with_inserts(ways):
        found = dict(ways)
        for _ in range(4):
            for cost, audit, roles, turns in list(found.values()):
                for name in ("user", "assistant"):
                    better(found, roles + name[0], (cost + 3, audit + "I", roles + name[0], (*turns, f"{name}:")))
        return found

    for (role, text), fault in zip(rows, faults):
        found = {}
        for cost, audit, roles, turns in with_inserts(ways).values():
            better(found, roles, (cost + 4, audit + "D", roles, turns))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                better(found, roles + (role[:1] or "?"), (cost, audit + "K", roles + (role[:1] or "?"), (*turns, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    better(found, roles + name[0], (cost + 3, audit + "R", roles + name[0], (*turns, f"{name}:{text}")))
        ways = found
    ends = [way for way in with_inserts(ways).values() if re.fullmatch("(s?(ua)+)?", way[2])]
    cost, audit, _, turns = min(ends)
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(rows, rows[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(turns).encode()).hexdigest())


@pytest.mark.parametrize("segment_rows", [3, 4096])
def test_repairs_equal_trying_all_edits(spark, segment_rows):
    # Made-up turns, many of them damaged.
    pick, rows, want = random.Random(segment_rows), [], {}
    for conv in range(400):
        roles = pick.choice([["user", "assistant"], ["user", "assistant", "system", "tool", ""], ["assistant"], ["user"]])
        said = [(turn * pick.randint(1, 2), pick.choice(roles), pick.choice(["a.", "b!", "c", " ", "", f"{turn}?", f"{turn}. \n", f"{turn}"]))
                for turn in range(pick.randint(1, 14))]
        rows += [(conv, *row) for row in said]
        ordered = sorted(said)
        turns = {t for t, _, _ in said}
        want[conv] = (max(turns) - min(turns) + 1 - len(turns), *best_repair([row[1:] for row in ordered]))
    pick.shuffle(rows)
    got = repair_digests(repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), segment_rows))
    assert {int(r.conv_id): tuple(r)[1:] for r in got.collect()} == want


def test_nulls_repeated_rows_and_a_very_long_conversation(spark):
    # Made-up turns.
    rows = [(None, None, None, None, 1)] * 2 + [(1, None, "user", "q.", 1), (1, 4, None, "a.", 1)] + [(2, 0, "user", "hi.", 1)] * 50
    rows += [(3, i, ("user", "assistant")[i % 2], f"{i}.", 1) for i in range(10_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    got = {r.conv_id: r for r in repair_digests(repair_turns(turns)).collect()}
    assert (got[None].audit, got[None].blank, got[None].gaps) == ("DD", 2, 0)
    assert (got["1"].audit, got["1"].cost, got["1"].gaps) == ("KR", 3, 0)
    assert (got["2"].audit, got["2"].duplicate) == ("K" + "D" * 49 + "I", 49)
    assert (got["3"].audit, got["3"].cost, got["3"].illegal) == ("K" * 10_000, 0, 0)
    assert repair_digests(repair_turns(turns.limit(0))).count() == 0
