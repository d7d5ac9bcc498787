"""Loading export files again and again into lasting tables; correcting the clean table. All events are made up."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from cartwheel.operators import marts
from cartwheel.plans import warehouse
from cartwheel.schema import RAW_FIELDS
from cartwheel.sources.lake import Lakehouse
from cartwheel.sources.topic import KafkaSink, read_folder
from cartwheel.sources.topic_folder import FolderSink


def line(i, kind="view", user="u1", session="s1"):
    return f"2025-01-06 10:{i // 60:02d}:{i % 60:02d} UTC,{kind},p{i % 3},10,a.b,acme,1.00,{user},{session}"


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(RAW_FIELDS), *lines]) + "\n")


def test_repeated_loads_extend_the_same_tables(spark, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    load = lambda: {r.table_name: r.row_count for r in warehouse.load_exports(spark, folder).collect()}
    assert set(load().values()) == {0}  # no file yet
    write(folder, "2025-Jan.csv", [line(0, "purchase"), line(1), line(1), "bad line"] + [line(i, user="bot", session="b") for i in range(60)])
    first = load()
    assert (first["bronze_events"], first["silver_events"], first["fact_rfm_segmentation"]) == (63, 62, 1)
    lake = Lakehouse.lasting(spark, folder)
    places = {name: lake.location(name) for name in marts.GOLD_TABLES}
    assert load() == first and places == {name: lake.location(name) for name in marts.GOLD_TABLES}
    # The bot passes the limit only with both files together; its earlier rows stay.
    write(folder, "2025-Feb.csv", [line(2, "purchase", "u2", "s2"), line(1)] + [line(100 + i, user="bot", session="b") for i in range(60)])
    second = load()
    assert (second["bronze_events"], second["silver_events"], second["fact_rfm_segmentation"]) == (125, 63, 2)
    assert sorted(t.name for t in spark.catalog.listTables(lake.database)) == sorted(["bronze_events", "silver_events", *marts.GOLD_TABLES])
    assert {r.cycle for r in warehouse.customer_segments(spark, folder, 2).collect()} == {2}


def test_sinks_number_messages_on_and_replace_repeated_batches(spark, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    messages = spark.createDataFrame([(b"k", b"1"), (b"k", b"2")], "msg_key binary, msg_value binary")
    publish = FolderSink(folder)
    for batch, frame in [(0, messages), (1, messages.limit(0)), (2, messages), (2, messages)]:
        publish(frame, batch)
    offsets = [r.msg_offset for r in read_folder(spark, folder).collect()]
    assert len(offsets) == len(set(offsets)) == 4
    # Without a broker, the other sink can only be followed to the missing connector.
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        KafkaSink("localhost:9092")(messages, 0)
