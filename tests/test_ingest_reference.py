"""Message encoding and rejects equal their reference SQL; landing files round-trip exactly."""

import os

import pytest

from cartwheel.plans import ingest
from cartwheel.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck_rows, normalize
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["event_message_encode", "bus_message_rejects"])
def test_ingest_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(ingest, name)(spark, path), REFERENCE_SQL[name], path)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inbox_file_write_round_trips_rows(spark, folder):
    path = os.path.join(data_root(), folder)
    landed = ingest.inbox_file_write(spark, path)
    per_file = [r["count"] for r in landed.groupBy("file_name").count().collect()]
    assert max(per_file) <= 1000 and min(per_file) >= 1
    _, want = duck_rows("SELECT * FROM shop_events", path)
    assert normalize(landed.drop("file_name").collect()) == normalize(want)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_message_publish_delivers_every_encoded_row(spark, folder):
    path = os.path.join(data_root(), folder)
    published = ingest.message_publish(spark, path)
    _, want = duck_rows(REFERENCE_SQL["event_message_encode"], path)
    assert normalize(published.select("msg_key", "msg_value").collect()) == normalize(want)
