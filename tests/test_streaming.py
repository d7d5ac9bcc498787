"""Streaming jobs on small hand-built inputs: reruns, repeats, late events, list changes, restarts.

All ids, sessions and message texts below are made up for the tests.
"""

import os
import tempfile

from cartwheel.schema import RAW_FIELDS, RAW_SCHEMA
from cartwheel.sources import csv_files, inbox, topic
from cartwheel.sources.topic import MESSAGE_SCHEMA
from cartwheel.streaming import bronze


def rows(spark, items):
    base = dict(event_time="2025-01-06 10:00:00 UTC", event_type="view", product_id="1", category_id="10",
                category_code="a.b", brand="acme", price="1.00", user_id="u1", user_session="s1")
    return spark.createDataFrame([tuple({**base, **r}[f] for f in RAW_FIELDS) for r in items], RAW_SCHEMA)


def t(i):
    return f"2025-01-06 10:{i // 60:02d}:{i % 60:02d} UTC"


def _write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


HEADER = ",".join(RAW_FIELDS)


def test_csv_scan_binds_by_position_and_rejects_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    good = "2025-01-06 10:00:00 UTC,view,1,10,a.b,acme,1.00,u1,s1"
    text = "﻿" + HEADER + "\n" + good + "\r\n" + "\n" + '2025-01-06 10:00:01 UTC,cart,2,10,,"Ac,me ""x""",2.00,u2,s2' + "\n"
    text += "2025-01-06 10:00:02 UTC,view,3,10,a,b,1.00,u3\n" + good + ",extra\n" + good + "\n"
    _write_csv(folder, "2025-Jan.part-000.csv", text)
    events = csv_files.csv_event_scan(spark, folder).collect()
    assert len(events) == 3
    quoted = [e for e in events if e.product_id == "2"][0]
    assert quoted.brand == 'Ac,me "x"' and quoted.category_code == "" and quoted.user_session == "s2"
    assert [e.user_session for e in events if e.product_id == "1"] == ["s1", "s1"]
    rejects = sorted((r.line_no, r.field_count) for r in csv_files.csv_rejects(spark, folder).collect())
    assert rejects == [(5, 8), (6, 10)]


def test_csv_ingest_takes_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="csv-ingest-")
    good = "2025-01-06 10:00:00 UTC,view,1,10,a.b,acme,1.00,u1,s1"
    _write_csv(f"{root}/files", "a.csv", HEADER + "\n" + good + "\n" + "short,row\n")
    bronze.ingest_csv(spark, f"{root}/files", f"{root}/bronze", f"{root}/rejects", f"{root}/ck")
    _write_csv(f"{root}/files", "b.csv", HEADER + "\n" + good + "\n" + good + "\n")
    bronze.ingest_csv(spark, f"{root}/files", f"{root}/bronze", f"{root}/rejects", f"{root}/ck")
    bronze.ingest_csv(spark, f"{root}/files", f"{root}/bronze", f"{root}/rejects", f"{root}/ck")
    assert bronze.read_loaded_csv(spark, f"{root}/bronze").count() == 3
    assert [(r.file_name, r.line_no) for r in bronze.read_csv_rejects(spark, f"{root}/rejects").collect()] == [("a.csv", 3)]


def _topic(spark, folder, values):
    data = [(b"k", None if v is None else v.encode("utf-8"), "t", 0, i, None) for i, v in enumerate(values)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def test_topic_ingest_decodes_objects_and_quarantines_the_rest(spark):
    root = tempfile.mkdtemp(prefix="topic-")
    values = ['{"event_time":"x","price":12.5,"brand":true,"extra":1}', "{}", '{"event_time":"y"', "[]", "", None,
              "plain text", '{"user_id":null,"user_session":"s"}']
    _topic(spark, f"{root}/topic", values)
    for _ in range(2):
        bronze.ingest_topic(topic.folder_stream(spark, f"{root}/topic"), f"{root}/bronze", f"{root}/rejects", f"{root}/ck")
    got = spark.read.parquet(f"{root}/bronze").select(*RAW_FIELDS).collect()
    assert len(got) == 3
    first = [g for g in got if g.event_time == "x"][0]
    assert (first.price, first.brand) == ("12.5", "true")
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{root}/rejects").collect()) == [2, 3, 4, 5, 6]


def test_landing_files_are_bounded_and_never_empty(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _topic(spark, f"{root}/topic", [f'{{"user_id":"u{i}"}}' for i in range(7)] + ["bad"])
    bronze.land_topic(topic.folder_stream(spark, f"{root}/topic"), f"{root}/inbox", f"{root}/rejects", f"{root}/ck", max_lines=3)
    bronze.land_topic(topic.folder_stream(spark, f"{root}/topic"), f"{root}/inbox", f"{root}/rejects", f"{root}/ck", max_lines=3)
    landed = inbox.read_jsonl(spark, f"{root}/inbox")
    sizes = [r["count"] for r in landed.groupBy("file_name").count().collect()]
    assert sum(sizes) == 7 and max(sizes) <= 3 and min(sizes) >= 1
    bronze.ingest_inbox(spark, f"{root}/inbox", f"{root}/bronze", f"{root}/ck2")
    bronze.ingest_inbox(spark, f"{root}/inbox", f"{root}/bronze", f"{root}/ck2")
    assert spark.read.parquet(f"{root}/bronze").count() == 7


def test_csv_fields_are_split_once(spark, tmp_path):
    # Made-up lines: bare, doubled and unclosed quotes, a lone carriage return and a very long quoted field.
    long = "x," * 100_000
    lines = [",".join("abcdefghi"), 'a,b"c,d,e"f,g,h,i,j,k', 'a,"b,""c""",d,e,f,g,h,i,j', 'a,"b,c,d,e,f,g,h,i', "a\rb,,,,,,,,\r",
             f'"{long}",b,c,d,e,f,g,h,i', 'a,"b,c,d,e,f,g,h']
    (tmp_path / "2025-Jan.part-000.csv").write_bytes("\n".join(["header", *lines]).encode())
    got = [list(r) for r in csv_files.csv_event_scan(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted([
        list("abcdefghi"), ["a", 'b"c', "d", 'e"f', "g", "h", "i", "j", "k"], ["a", 'b,"c"', *"defghij"],
        ["a", '"b', *"cdefghi"], ["a\rb", *[""] * 8], [long, *"bcdefghi"]])
    assert [(r.line_no, r.field_count) for r in csv_files.csv_rejects(spark, str(tmp_path)).collect()] == [(8, 8)]


def test_only_one_whole_json_object_is_a_message(spark):
    # Made-up message values, most of them deliberately broken.
    bad = ["", " ", "{", "[]", "[{}]", "1", "null", '{"brand":"x"} x', '{"brand":"x"}{"brand":"y"}', '{"brand":"x"},{"brand":"y"}',
           "{'brand':'x'}", '{"price":NaN}', "text", None]
    good = ["{}", '{"brand":"x","other":[1]}', ' {"brand":\n null} ']
    frame = spark.createDataFrame([(v.encode() if v is not None else None,) for v in bad + good], "msg_value binary")
    from cartwheel.sources.messages import decode_messages

    assert sorted(str(r.brand) for r in decode_messages(frame).collect()) == ["None", "None", "x"]


def test_numbers_in_messages_keep_their_text(spark):
    # Made-up message values.
    values = ['{"price":12.50,"brand":"a \\" : 7, b","user_id": -1e2 , "product_id":1}', '{"price":"3.10","brand":true}',
              '{"brand":"' + 'x\\n1' * 50_000 + '","price":0.0}']
    frame = spark.createDataFrame([(v.encode(),) for v in values], "msg_value binary")
    from cartwheel.sources.messages import decode_messages

    one, two, three = decode_messages(frame).collect()
    assert (one.price, one.brand, one.user_id, one.product_id) == ("12.50", 'a " : 7, b', "-1e2", "1")
    assert (two.price, two.brand) == ("3.10", "true")
    assert (three.price, len(three.brand)) == ("0.0", 150_000)


def test_offsets_identify_messages_across_publishes(spark, scratch_dir):
    from cartwheel.sources.topic_folder import publish_to_folder

    folder = tempfile.mkdtemp(dir=scratch_dir) + "/topic"
    messages = spark.createDataFrame([(b"k", b"1"), (b"k", b"2")], "msg_key binary, msg_value binary")
    for _ in range(2):
        publish_to_folder(messages, folder)
    published = topic.read_folder(spark, folder)
    assert published.select("topic_partition", "msg_offset").distinct().count() == published.count() == 4


def _no_lists(spark):
    return spark.createDataFrame([], "user_id string"), spark.createDataFrame([], "user_session string")
