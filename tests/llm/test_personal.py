import itertools
import os
import random
import re

import numpy as np

from cartwheel.llm.personal import KINDS, LABELS, ShapeField, find_personal_data, joined, pattern_spans, redact
from tests.conftest import data_root

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


DOUBLED = {str(d): sum(map(int, str(2 * d))) for d in range(10)}


def well_formed(kind, text):
    digits = [c for c in text if c in "0123456789"]
    if kind == "ip":
        return all(part.lstrip("0") in {str(n) for n in range(1, 256)} | {""} for part in text.split("."))
    if kind == "card":
        others, every_second = digits[::-1][::2], digits[::-1][1::2]
        return len(digits) in range(12, 20) and (sum(map(int, others)) + sum(DOUBLED[d] for d in every_second)) % 10 == 0
    return kind == "email" or len(digits) in range(9, 16)


def plainly(text):
    return joined([(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if well_formed(kind, m[0])])


def test_patterns_equal_their_plain_form(spark):
    # Made-up fragments that touch, overlap or break the patterns.
    parts = ["a", "@", ".", "b.c", "1", "255", "256", "-", " ", "+1", "(", ")", "_", "4111 1111 1111 1111", "é", "\n", "x@y.z", "10.0.0.1", "...", "555-0142"]
    pick = random.Random(4)
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 25))) for _ in range(20_000)]
    texts += [r.text for r in spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")).select("text").collect()]
    texts += ["0" * 5000 + "1.1.1.1", "1." + "9" * 5000 + ".1.1", "0" * 5000 + ".0.00255.256 1.2.3.0256"]
    for text in texts:
        assert joined(pattern_spans(text)) == plainly(text), text


def test_viterbi_equals_trying_every_labelling():
    field = ShapeField(steps=20)
    runs = [[["bias", f"digits={d}"] for d in digits] for digits in ([3], [3, 7], [1, 10, 4], [3, 3], [16])]
    moves = field.transition + field.barred
    for run, path in zip(runs, field.decode(runs)):
        scores = field._scores(run)
        value = lambda p: moves[-1, p[0]] + sum(scores[t, x] for t, x in enumerate(p)) + sum(moves[a, b] for a, b in itertools.pairwise(p))
        assert np.isclose(value(path), max(map(value, itertools.product(range(len(LABELS)), repeat=len(run)))))


def test_loose_forms_are_added_and_clean_text_is_left_alone(spark):
    # Made-up personal data in forms that the labelled table doesn't hold word for word.
    rows = [(1, "Write to tom[at]web[dot]net, or call (312) 555-0187."), (2, "In 2023 (May) we sold 1,500 of [3] for 12.50, id 4279055890764999."),
            (3, None), (4, ""), (5, "mail a@b.co\nfrom 10.0.0.1"), (6, "7" * 300_000), (7, "1.1 " * 100_000), (5, "mail a@b.co\nfrom 10.0.0.1")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in find_personal_data(frame).collect()}
    assert got == {1: "email:9:27,phone:37:51", 2: "", 3: "", 4: "", 5: "email:5:11,ip:17:25", 6: "", 7: ""}
    texts = {r.doc_id: r.text for r in redact(frame).collect()}
    assert texts[1] == "Write to <email>, or call <phone>." and texts[2] == rows[1][1] and texts[3] is None
    assert texts[5] == "mail <email>\nfrom <ip>" and find_personal_data(frame.limit(0)).count() == 0


def test_corpus_gets_no_loose_matches(spark):
    out = find_personal_data(spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")))
    for row in out.collect():
        found = len([s for s in row.spans.split(",") if s])
        assert found == row.n_email + row.n_ip + row.n_card + row.n_phone, row.spans
