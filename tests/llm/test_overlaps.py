import random

import numpy as np
import pytest

from cartwheel.llm.components import connected_components
from cartwheel.llm.overlaps import Partition, _rare, _untried, link_documents


def grams(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plainly(rows, width, percent):
    """Components over all pairs, compared one by one."""
    sets = [(i, grams(text, width)) for i, text in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (i, one) in enumerate(sets):
        for j, other in sets[:n]:
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets}


def corpus(pick):
    """Texts with copies, copies of graded likeness, chains of small edits and passages in common."""
    word = lambda: pick.choice("abcdefghijklmnopqrstuvwxyz") + str(pick.randint(0, 60))
    texts = [None, "", " \n", "One", "one", "a b", "A B", "é É", "É É"]
    passage = [word() for _ in range(40)]
    for size in (4, 12, 30, 90, 300, 900):
        base = [word() for _ in range(size)]
        for n in range(25):
            edited = list(base)
            for _ in range(pick.randint(0, max(1, size // 12))):
                edited[pick.randrange(size)] = word()
            texts.append(" ".join(edited))
        for _ in range(12):
            base = base[:]
            base[pick.randrange(size)] = word()
            texts.append(" ".join(base))
        texts += [" ".join([word() for _ in range(size)] + passage) for _ in range(6)] + texts[-2:]
    return list(enumerate(texts))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_components_equal_comparing_all_pairs(spark, width, percent):
    rows = corpus(random.Random(width))
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(frame, width, percent).collect()}
    assert got == plainly(rows, width, percent)
    assert link_documents(frame.limit(0), width, percent).count() == 0


def test_repeated_rows_come_out_as_often_as_they_went_in(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text)] * 4 + [(2, text + " more")] * 3 + [(3, "other words")] * 2 + [(4, None)] * 2
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1)] * 4 + [(2, 1)] * 3 + [(3, 3)] * 2 + [(4, 4)] * 2


@pytest.mark.parametrize("documents", [100, 10**9])
@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_an_index_entry(documents, percent):
    """Also for a corpus so large that one-deletion neighbourhoods are used."""
    partition, pick = Partition(percent, documents), np.random.default_rng(percent)
    for size in [*range(1, 40), 60, 99, 250, 1000, 3000]:
        for _ in range(8):
            one = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
            gone = pick.integers(0, size * (100 - percent) // 100 + 1)
            other = np.sort(pick.permutation(one)[gone:])
            new = (100 * len(other) - percent * len(one)) // percent
            other = np.unique(np.concatenate((other, pick.integers(0, 2**64, max(0, int(new)), dtype=np.uint64))))
            common = len(np.intersect1d(one, other))
            if 100 * common >= percent * (len(one) + len(other) - common):
                assert len(np.intersect1d(partition.entries(one), partition.entries(other)))


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_as_many_entries_as_counted(percent):
    partition, pick = Partition(percent, 1000), np.random.default_rng(percent)
    most = 1
    for size in [300, 800, 1500, 3000] * 5:
        one = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
        other = np.sort(pick.permutation(one)[size * (100 - percent) // 100 :])
        (x, sure_x), (y, sure_y) = partition.counted_entries(one), partition.counted_entries(other)
        _, at_x, at_y = np.intersect1d(x, y, return_indices=True)
        shared = np.unique(sure_x[at_x], return_counts=True), np.unique(sure_y[at_y], return_counts=True)
        assert all((counts >= sure).any() for sure, counts in shared)
        most = max(most, sure_x.max())
    assert most > 1


def test_a_common_line_makes_no_pairs(spark):
    """Each document gives up its most frequent entries, and a pair in many entries is tried in one."""
    rows = [(i, e, 2, n) for i in (1, 2, 3) for e, n in ((10, 900), (i, 2), (i + 100, 2))]
    kept = _rare(spark.createDataFrame(rows, "id long, entry long, least int, n long"))
    assert sorted((r.id, r.entry) for r in kept.collect()) == [(1, 1), (1, 101), (2, 2), (2, 102), (3, 3), (3, 103)]
    members = _untried(spark.createDataFrame([(e, node) for e in range(50) for node in (1, 2)], "entry long, node long"))
    one, other = members.filter("node = 1").alias("a"), members.filter("node = 2").alias("b")
    tried = one.join(other, "entry").filter("not arrays_overlap(a.earlier, b.earlier)")
    assert [r.entry for r in tried.select("entry").collect()] == [0]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 101: 100, 103: 100}


def test_large_sets_on_both_sides_of_a_power_of_two_link(spark):
    pick = random.Random(9)
    text = lambda size: [f"w{pick.randrange(10**6)}" for _ in range(size)]
    rows = []
    for size in (480, 980, 1990):  # a fifth more or less than 512, 1,024 and 2,048 n-grams
        base = text(size)
        rows += [" ".join(base + text(size * part // 100)) for part in (0, 6, 12, 20, 24, 30, 60)]
    rows = list(enumerate(rows))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()}
    assert got == plainly(rows, 5, 80)
