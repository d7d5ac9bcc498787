import json

from pyspark.sql import functions as F

from cartwheel.llm.chat import LAYOUTS, canonical_turns, conversation_records, format_turns, formatted_digests, read_loss_text, read_turns

# Made-up chat records, some with the template's own marks in their texts.
ODD = "\\### user\n</turn>\n\\\\</turn> #### x\\"
TALK = [("user", ODD), ("assistant", ODD + "é😀"), ("assistant", ""), ("us\\ner\n", "\n")]


def test_layouts_map_to_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 3},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "response": "a"}, {"completion": "a", "prompt": "q"}, {"question": "q", "answer": "a", "n": [1]},
        {"instruction": "q", "output": "a"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(90, None), (91, "not json"), (92, "{}"), (93, json.dumps({"messages": [], "prompt": "x"}))]
    got = {r.i: r.turns for r in canonical_turns(spark.createDataFrame(rows, "i long, record string")).collect()}
    for i in range(len(records)):
        assert [tuple(t) for t in got[i]] == [("user", "q"), ("assistant", "a")]
    assert [got[i] for i in (90, 91, 92, 93)] == [None] * 4


def test_texts_and_loss_read_back(spark):
    turns = spark.createDataFrame([(1, i, r, t, "x") for i, (r, t) in enumerate(TALK)] + [(2, 0, None, None, "x")],
                                  "conv_id long, turn long, role string, text string, formatted string")
    out = format_turns(canonical_turns(conversation_records(turns)))
    got = {r.conv_id: r for r in out.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                                            read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == TALK and got[1].loss == ODD + "é😀"
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].loss == ""
    assert formatted_digests(conversation_records(turns.limit(0))).count() == 0


def test_a_turn_may_be_longer_than_the_json_readers_default(spark):
    size = 20_000_001
    record = F.concat(F.lit('{"messages":[{"role":"user","content":"'), F.repeat(F.lit("x"), F.lit(size)), F.lit('"}]}'))
    turns = canonical_turns(spark.range(1).select(record.alias("record")))
    assert turns.select(F.transform("turns", lambda t: F.length(t["text"])).alias("sizes")).first().sizes == [size]


def test_every_layout_is_written_and_read(spark):
    said = [("system", "s"), ("user", "q"), ("assistant", ODD)]
    rows = [(conv, i, role, text) for conv in range(200) for i, (role, text) in enumerate(said[conv % 2 :])]
    rows += [(200 + conv, 0, "user", None) for conv in range(20)]
    records = conversation_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), LAYOUTS)
    got = canonical_turns(records).collect()
    assert {tuple(sorted(json.loads(r.record))) for r in got} == {tuple(sorted({x.items[0]} if x.items else {f for _, f in x.fields})) for x in LAYOUTS}
    for r in got:
        assert [tuple(t) for t in r.turns] == (said[r.conv_id % 2 :] if r.conv_id < 200 else [("user", "")])


def test_fields_may_be_missing_from_a_message_or_belong_to_another_layout(spark):
    records = [{"messages": [{"role": "user"}, {"role": "assistant", "content": "a"}]}, {"prompt": "q", "response": "a", "question": "x"},
               {"instruction": "s", "input": "q", "output": "a", "prompt": "x"}, {"messages": [None, {"role": "user", "content": "q"}]}]
    frame = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "i long, record string")
    got = {r.i: [tuple(t) for t in r.turns] for r in canonical_turns(frame).collect()}
    assert got == {0: [("user", ""), ("assistant", "a")], 1: [("user", "q"), ("assistant", "a")],
                   2: [("system", "s"), ("user", "q"), ("assistant", "a")], 3: [("", ""), ("user", "q")]}
