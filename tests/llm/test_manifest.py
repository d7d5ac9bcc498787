import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.manifest import fold, proof_text, prove, row_hash
from cartwheel.llm.places import with_places


def digest(text):
    return sha256(text.encode()).hexdigest()


def plainly(nodes):
    """Root of a list of hashes, and each one's siblings from the leaf up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("digits,sizes", [(1, [1, 2, 15, 16, 17, 256, 257, 300]), (2, [1, 16, 17, 256, 700]), (3, [1, 300, 4200])])
def test_roots_and_proofs_equal_a_plain_tree(spark, digits, sizes):
    pick = random.Random(digits)
    names = [None, "", "é", "z", "Z", "a", "b", "c"][: len(sizes)]
    rows = [(pick.randrange(10**12), name) for name, size in zip(names, sizes) for _ in range(size)]
    pick.shuffle(rows)
    leaves = spark.createDataFrame(rows, "id long, name string").repartition(7).withColumn("leaf", row_hash("id", "name"))
    proved = prove(leaves, "name", "id", digits=digits)
    got = {(r.id, r.name): r for r in proved.select("*", proof_text(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("top")).collect()}
    groups = sorted(set(n for _, n in rows), key=lambda n: (n is not None, (n or "").encode()))
    trees = {}
    for name in groups:
        ids = sorted(i for i, n in rows if n == name)
        shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        trees[name] = (ids, *plainly([digest(shown(i) + shown(name)) for i in ids]))
    root, rest = plainly([trees[n][1] for n in groups])
    assert len(got) == len(rows)
    for name, more in zip(groups, rest):
        ids, subroot, paths = trees[name]
        for i, path in zip(ids, paths):
            row = got[i, name]
            assert (row.subroot, row.root, row.top, row.proof) == (subroot, root, root, "".join(path + more))


def test_repeated_rows_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, "a", 5)] * 40 + [(None, None, None)] * 2, "id long, name string, places int").withColumn("leaf", row_hash("id"))
    proved = prove(leaves, "name", "id")
    assert proved.columns == [*leaves.columns, "subroot", "root", "path"] and proved.count() == 42
    assert proved.filter(fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert prove(leaves.limit(0), "name", "id").count() == 0


def test_places_of_groups_that_span_partitions(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "hot").alias("name"), (F.col("id") * 7919 % 5000).alias("value"))
    got = with_places(rows.repartition(9), ["name"], ["value"]).collect()
    for name in ("hot", None):
        mine = sorted((r.place, r.value, r.places) for r in got if r.name == name)
        values = sorted(v for _, v, _ in mine)
        assert mine == [(i, v, len(values)) for i, v in enumerate(values)]
