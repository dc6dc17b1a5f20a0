"""Gate message decoding and the wire format round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdflow import schemas
from crowdflow.plans.batch import events
from crowdflow.sources import gate
from crowdflow.sources.wire import encode_events

# Payloads made up for the tests, one per decoding rule.
PAYLOADS = [
    ('{"event_time":"2026-04-03T10:00:00.123","area_id":"中央广场","action":"in","user_id":"user-7"}', True),
    ('{"event_time":"2026-04-03T10:00:00.123Z","area_id":"x","action":"out","user_id":"u"}', True),
    ('{ "user_id" : "u", "action":"in",\n "area_id":"\\u4e2d", "event_time":"2026-04-03T10:00:00.000", "fw": 3}', True),
    ('{"event_time":null,"area_id":"x"}', True),
    ('{}', True),
    ('{"event_time":"2026/04/03 10:00:00","area_id":"x"}', False),
    ('{"event_time":1775210400000,"area_id":"x"}', False),
    ('{"event_time":"2026-04-03","area_id":"x"}', False),
    ('{"event_time":"2026-04-03T10:00:00.000","area_id":"x"', False),
    ('[]', False),
    ('null', False),
    ('', False),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, dt.datetime(2026, 4, 3), None, bytearray(p.encode())) for i, (p, _) in enumerate(PAYLOADS)]
    rows.append((0, len(PAYLOADS), dt.datetime(2026, 4, 3), None, None))
    msgs = spark.createDataFrame(rows, schemas.GATE_MESSAGE)
    return {r.msg_offset: r for r in gate.decode_messages(msgs).collect()}, msgs


def test_decodable_payloads(decoded):
    rows, _ = decoded
    for i, (_, ok) in enumerate(PAYLOADS):
        assert (rows[i].corrupt_record is None) == ok, PAYLOADS[i][0]
    assert rows[0].event_time == dt.datetime(2026, 4, 3, 10, 0, 0, 123000)
    assert rows[1].event_time == dt.datetime(2026, 4, 3, 10, 0, 0, 123000)
    assert rows[2].area_id == "中"
    assert rows[3].event_time is None and rows[3].area_id == "x"
    assert rows[5].area_id is None and rows[5].corrupt_record.startswith("{")


def test_null_payload_is_all_null(decoded):
    rows, _ = decoded
    last = rows[len(PAYLOADS)]
    assert (last.event_time, last.area_id, last.corrupt_record) == (None, None, None)


def test_quarantine_lists_non_events(decoded):
    _, msgs = decoded
    bad = sorted(r.msg_offset for r in gate.quarantine(msgs).collect())
    expected = [i for i, (_, ok) in enumerate(PAYLOADS) if not ok] + [3, 4, len(PAYLOADS)]
    assert bad == sorted(expected)


def test_encode_then_decode_gives_back_events(spark, sf0001):
    # The wire format carries milliseconds, so stored times compare at that precision.
    ev = events(spark, sf0001).withColumn("event_time", F.date_trunc("millisecond", "event_time"))
    enc = encode_events(ev).withColumn("msg_value", F.col("msg_value").cast("binary"))
    msgs = enc.select(F.lit(0).alias("msg_partition"), F.col("seq").alias("msg_offset"), "msg_value")
    back = gate.decode_messages(msgs).select(F.col("msg_offset").alias("seq"), "event_time", "area_id", "action",
                                             "user_id")
    assert back.where(F.col("event_time").isNull()).count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ev.collect()))


def test_strict_decoding_stops_on_bad_payload(decoded):
    _, msgs = decoded
    good = msgs.where(F.col("msg_offset") <= 4)
    assert gate.decode_strict(good).count() == 5
    with pytest.raises(Exception, match="undecodable gate message"):
        gate.decode_strict(msgs).collect()


def test_published_messages_decode_back(spark, sf0001, tmp_path):
    from crowdflow.sources.wire import publish_events

    ev = events(spark, sf0001).withColumn("event_time", F.date_trunc("millisecond", "event_time"))
    publish_events(encode_events(ev), str(tmp_path / "topic"), "text")
    lines = spark.read.text(str(tmp_path / "topic"))
    msgs = lines.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                        F.col("value").cast("binary").alias("msg_value"))
    decoded = gate.decode_messages(msgs)
    assert decoded.where(F.col("corrupt_record").isNotNull()).count() == 0
    back = decoded.select("event_time", "area_id", "action", "user_id")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, ev.select("event_time", "area_id", "action", "user_id").collect()), key=repr)


def test_arrival_seq_is_unique_and_follows_offsets(spark, sf001):
    from pyspark.sql import Window

    from crowdflow.sources.tables import read_gate_messages

    msgs = gate.with_arrival_seq(read_gate_messages(spark, sf001).select("msg_partition", "msg_offset"))
    assert msgs.select("seq").distinct().count() == msgs.count()
    w = Window.partitionBy("msg_partition").orderBy("msg_offset")
    out_of_order = msgs.withColumn("prev", F.lag("seq").over(w)).where(F.col("prev") >= F.col("seq")).count()
    assert out_of_order == 0


def test_broken_json_is_a_corrupt_record(spark):
    good = '{"event_time":"2026-04-03T10:00:00.123","area_id":"A","action":"in","user_id":"u"}'
    broken = [good + " x", good + good, good.replace('"', "'"), '{"area_id":NaN}', good + "]", good + ",1"]  # made up
    messages = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate([good, good + " \n", *broken])],
                                     "msg_partition int, msg_offset bigint, msg_value binary")
    found = {r.msg_offset: r.corrupt_record for r in gate.decode_messages(messages).collect()}
    assert found == {0: None, 1: None} | {i + 2: t for i, t in enumerate(broken)}
    for read in (lambda d: d.count(), lambda d: d.select("area_id").collect()):
        try:
            read(gate.decode_strict(messages))
        except Exception as error:
            assert "undecodable" in str(error)
        else:
            raise AssertionError("strict decoding went on")


def test_levels_where_the_warning_limit_is_above_the_alert_limit(spark):
    from crowdflow.functions.columns import level_or_none

    rows = spark.range(1, 6).select("id", level_or_none("id", F.lit(3), F.lit(1)).alias("level")).collect()
    assert [r.level is not None for r in rows] == [False, False, False, True, True]


def test_published_history_is_compressed_and_whole(spark, sf0001, tmp_path):
    from crowdflow.plans import batch

    returned = batch.event_replay_publish(spark, sf0001, str(tmp_path / "topic"))
    assert all(p.name.endswith(".txt.gz") for p in (tmp_path / "topic").glob("part-*"))
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "topic")).collect())
    assert lines == sorted(r.msg_value for r in returned.collect()) and len(lines) == batch.events(spark, sf0001).count()


def test_each_payload_is_parsed_once(decoded):
    """However many columns and filters use the parsed fields."""
    _, msgs = decoded
    for df in (gate.good_events(msgs), gate.quarantine(msgs)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
