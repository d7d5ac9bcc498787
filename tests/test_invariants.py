"""Plan-level and round-trip invariants."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import cleaning
from cartwheel.plans import reports
from cartwheel.sources import messages, topic
from cartwheel.sources.tables import raw_events
from tests.compare import normalize
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.sales_drilldown, reports.session_summary, reports.daily_active_users, reports.bronze_quality_profile,
     reports.brand_rank_by_category, reports.cart_abandonment_daily, reports.approx_price_quantiles],
)
def test_no_python_in_plans(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_repartitioning_the_input_changes_no_result(spark, folder):
    raw = raw_events(spark, folder)
    once = normalize(cleaning.clean_events(raw).collect())
    assert normalize(cleaning.clean_events(raw.repartition(7, "product_id")).collect()) == once
    assert normalize(cleaning.clean_events(raw.repartition(3)).collect()) == once


def test_decoding_undoes_encoding_including_nulls(spark, folder):
    raw = raw_events(spark, folder)
    encoded = messages.encode_events(raw).select(
        F.lit(0).alias("topic_partition"), F.lit(0).cast("bigint").alias("msg_offset"), "msg_key", "msg_value"
    )
    assert messages.message_rejects(encoded).count() == 0
    assert normalize(messages.decode_messages(encoded).collect()) == normalize(raw.collect())


def test_kafka_adapter_options():
    source = topic.kafka_source_options("b1:9092,b2:9092", "events", 5000)
    assert source == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "5000",
    }
    sink = topic.kafka_sink_options("b1:9092", "events")
    assert sink["topic"] == "events" and sink["kafka.bootstrap.servers"] == "b1:9092"


def test_kafka_rows_rename_key_and_value(spark):
    df = spark.createDataFrame([(b"k", b"v")], "msg_key binary, msg_value binary")
    assert topic.to_kafka_rows(df).columns == ["key", "value"]
