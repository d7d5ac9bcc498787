import zlib
from collections import Counter, defaultdict

import numpy as np

from cartwheel.llm.shards import shard_documents


def check(rows, shards, got, slack):
    texts = {i: text or "" for i, text in rows}
    assert {r.doc_id for r in got} == set(texts) and len(got) == len(rows)
    load, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [load[s] for s in range(shards)]
    assert max(sizes) - min(sizes) <= slack * np.mean(sizes), sizes


def test_shards_are_even_and_copies_stay_together(spark):
    pick = np.random.default_rng(1)
    rows = [(i, "word é " * int(n)) for i, n in enumerate(pick.lognormal(3, 1, 4000))]
    rows += [(10_000 + i, "a copied text") for i in range(300)] + [(20_000, None), (20_001, "")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    check(rows, 8, got, 0.01)
    assert len({r.shard for r in got if 10_000 <= r.doc_id < 20_000}) == 1


def test_group_larger_than_a_shard_is_spread(spark):
    rows = [(i, "the same text") for i in range(3000)] + [(3000 + i, f"other text {i}") for i in range(3000)]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, shard int, size int")
    check(rows, 8, shard_documents(frame, 8).collect(), 0.05)
    assert shard_documents(frame.limit(0), 8).count() == 0


def test_one_row_repeated_is_spread_like_other_copies(spark):
    rows = [(7, "the same text")] * 3000 + [(3000 + i, f"other text {i}") for i in range(3000)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 8).collect()
    check(rows, 8, got, 0.05)
