import datetime as dt

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.payload import decode_base64_text
from chirpflow.operators import topic
from chirpflow.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA

T0 = dt.datetime(2026, 4, 1, 10, 0, tzinfo=dt.timezone.utc)


def _envelopes(spark, payloads):
    rows = [(str(i), T0, None if p is None else (p.encode("utf-8") if isinstance(p, str) else p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_encode_then_parse_is_lossless(spark):
    recs = [("1", "2026-04-01 10:00:00", "hola", [0.5, 0.25], 0.5, 0.25, None, "d", 10,
             -74.0, 4.5, 1, 2),
            ("2", None, None, None, None, None, None, None, None, None, None, 0, 0),
            ("3", "x", "comma, \"quote\" and ñ", [1e-5, 1.0], 1e-5, 1.0, "", "", 0,
             0.0, 0.0, 9, 9)]
    df = spark.createDataFrame(recs, RECORD_SCHEMA)
    env = topic.to_envelopes(df)
    text = env.select(F.col("data").cast("string")).first()[0]
    assert text.index('"id_tweet"') < text.index('"favorite_count"') and '"user_location":null' in text
    parsed = topic.parse_payload(env)
    assert {r.status for r in parsed.collect()} == {"ok"}
    back = parsed.select(*RECORD_FIELDS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_decode_and_parse_statuses(spark):
    payloads = [
        '{"id_tweet": "1", "polarity": 1, "user_followers_count": 5, "user_created_at": "x"}',
        None,
        b"\xff\xfe",
        "",
        '{"id_tweet": "1", "created_at": "2026-04-01 10:0',
        '{"id_tweet": 1}',
        '{"polarity": "0.5"}',
        '{"user_followers_count": 1.5}',
        '[1, 2]',
        '{"sentiment": [0.5, "a"]}',
    ]
    df = _envelopes(spark, payloads)
    dec = {r.message_id: (r.body, r.valid) for r in topic.decode_payload(df).collect()}
    assert dec["1"] == (None, False) and dec["2"] == (None, False) and dec["3"] == ("", True)
    parsed = {r.message_id: r for r in topic.parse_payload(df).collect()}
    assert [parsed[str(i)].status for i in range(len(payloads))] == [
        "ok", "null", "invalid_utf8", "invalid_json", "invalid_json", "invalid_json",
        "invalid_json", "invalid_json", "invalid_json", "invalid_json"]
    ok = parsed["0"]
    assert (ok.id_tweet, ok.polarity, ok.user_followers_count, ok.created_at) == ("1", 1.0, 5, None)
    assert ok.corrupt_record is None and parsed["4"].corrupt_record.startswith('{"id_tweet"')
    assert parsed["2"].corrupt_record is None


def test_strict_decode_fails(spark):
    df = _envelopes(spark, [b"\xff"])
    with pytest.raises(Exception):
        topic.decode_payload(df, strict=True).collect()


def test_decode_base64_text(spark):
    cases = [("c3RhcnQ=", "start"), ("  c3Rh\ncnQ=  ", "start"), ("c3RhcnQ", None),
             ("!!!", ""), ("", ""), (None, None), ("/w==", None), ("w6E=", "á"),
             ("c3Rh=cnQ=", None)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, d string")
    got = [r[0] for r in df.orderBy("i").select(decode_base64_text("d")).collect()]
    assert got == [c[1] for c in cases]


def test_window_and_shard(spark):
    rows = [("10", dt.datetime(2026, 4, 1, 10, 0, 59, tzinfo=dt.timezone.utc), b"a"),
            ("11", dt.datetime(2026, 4, 1, 10, 1, 0, tzinfo=dt.timezone.utc), b"b"),
            ("x", dt.datetime(2026, 4, 1, 10, 1, 30, tzinfo=dt.timezone.utc), None)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r.message_id: r for r in topic.window_shard_assign(df).collect()}
    assert got["10"].window_start.minute == 0 and got["10"].window_end.minute == 1
    assert got["11"].window_start.minute == 1 and got["11"].window_end.minute == 2
    assert (got["10"].shard_id, got["11"].shard_id, got["x"].shard_id) == (2, 3, None)
    batches = topic.window_shard_batches(df, shards=1).collect()
    got = sorted((b.window_start.minute, b.shard_id is None, [x.body for x in b.batch])
                 for b in batches)
    assert got == [(0, False, ["a"]), (1, False, ["b"]), (1, True, [None])]


def test_batch_order_nulls_first(spark):
    t = dt.datetime(2026, 4, 1, 10, 0, 5, tzinfo=dt.timezone.utc)
    rows = [("1", t, b"z"), ("2", t, None), ("3", t - dt.timedelta(seconds=1), b"y"), ("4", t, b"a")]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    b = topic.window_shard_batches(df, shards=1).first().batch
    assert [x.body for x in b] == ["y", None, "a", "z"]


def test_a_filter_on_parsed_records_does_not_parse_again(spark):
    parsed = topic.parse_payload(_envelopes(spark, ['{"id_tweet": "1"}', "no record"]))
    kept = parsed.where("status = 'ok'").select("id_tweet")
    assert [r.id_tweet for r in kept.collect()] == ["1"]
    before, after = (df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")
                     for df in (parsed, kept))
    assert 0 < after <= before
    size = len(kept._jdf.queryExecution().optimizedPlan().toString())
    assert size < 1.5 * len(parsed._jdf.queryExecution().optimizedPlan().toString())
