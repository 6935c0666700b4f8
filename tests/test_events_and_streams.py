"""Event encoding and decoding, and the streaming jobs against their batch equivalents."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.operators import events, reports
from ordergate.sinks.topic import as_envelopes, publish_envelopes
from ordergate.sources.orders import text_orders
from ordergate.streaming import jobs
from ordergate.streaming.landing import land, offset_portions
from ordergate.streaming.source import read_envelope_stream, validated_stream

# Made-up order rows for the tests, including empty cells and non-ASCII text.
ROWS = [
    ("4000000001", "C100000001", "Bắc Lạc", "238000", " Paid ", "2024-01-05", "2024-01-05 10:00:00"),
    ("4000000002", "C100000002", "Nam Vân", "abc", "cancelled", "2024-13-40", None),
    (None, "C100000001", "Bắc Lạc", "500000.0", "PAID", "2024-02-29", "2024-03-01 00:00:00"),
    ("x4000000004", "C100000003", "", "1.2e5", "pending", "2024-01-01", ""),
    ("4000000005", "C100000002", "Nam Vân", "700000", "CANCELLED", "2024-01-02", "2024-01-02 00:00:00"),
    ("4000000006", "C100000001", "Bắc Lạc", "1000", "paid", "2024-01-03", "2024-01-03 00:00:00"),
]


def text_rows(spark):
    return spark.createDataFrame(ROWS, schemas.ORDER_TEXT)


def test_encode_then_decode_gives_back_every_cell(spark):
    sent = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    encoded = events.encode_events(text_orders(text_rows(spark)), sent_at=sent)
    rows = encoded.collect()
    decoded = [json.loads(bytes(r.value).decode("utf-8")) for r in rows]
    expected = sorted([tuple("" if v is None else v for v in row) for row in ROWS])
    got = sorted(tuple(d[c] for c in schemas.ORDER_TEXT_COLUMNS) for d in decoded)
    assert got == expected
    assert all(set(d) == set(schemas.EVENT_FIELDS) for d in decoded)
    assert all(d["event_sent_at"] == "2024-05-01T12:00:00.123456+00:00" for d in decoded)
    assert all(bytes(r.key).decode("utf-8") == json.loads(bytes(r.value))["order_id"] for r in rows)
    assert any("Bắc Lạc".encode("utf-8") in bytes(r.value) for r in rows)

    envelopes = as_envelopes(encoded, "order_feed", 3)
    back = events.decode_events(envelopes).collect()
    got_back = sorted(tuple(r[c] for c in schemas.ORDER_TEXT_COLUMNS) for r in back)
    assert got_back == expected


def test_text_scan_refuses_empty_input(spark):
    import pytest

    from ordergate.sources.orders import EmptyInputError

    with pytest.raises(EmptyInputError):
        text_orders(spark.createDataFrame([], schemas.ORDER_TEXT))


def envelope_frame(spark, values):
    rows = [(b"k", v, "order_feed", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_undecodable_payloads_fail_all_four_rules(spark):
    good = json.dumps({"order_id": "1", "customer_id": "C1", "province": "P", "amount": "5", "status": "paid",
                       "order_date": "2024-01-01", "updated_at": "2024-01-01 00:00:00", "event_sent_at": "x"})
    values = [good.encode(), b'{"order_id": "1", "cust', b"", None, b"[1, 2]", b'{"order_id": "1"} trailing',
              b'{"order_id": 7, "channel": "web", "amount": null}', b'{"order_id": "1"}{"order_id": "2"}',
              b'{"order_id": "1"}, {"order_id": "2"}']
    env = envelope_frame(spark, values)
    validated = {r.kafka_offset: r for r in events.validate_events(events.decode_events(env)).collect()}
    assert validated[0].error_reason == ""
    all_four = "INVALID_ORDER_ID,INVALID_AMOUNT,INVALID_DATE,MISSING_PROVINCE"
    for offset in (1, 2, 3, 4, 5, 7, 8):
        assert validated[offset].error_reason == all_four
        assert validated[offset].customer_id is None
    assert validated[1].raw_value == '{"order_id": "1", "cust'
    assert validated[3].raw_value is None
    assert validated[6].order_id == 7
    undecodable = sorted(r.kafka_offset for r in events.undecodable_events(env).collect())
    assert undecodable == [1, 2, 3, 4, 5, 7, 8]


def test_json_values_other_than_strings_keep_their_source(spark):
    # Made-up payloads with retyped, nested and repeated members.
    values = {
        b'{"amount": 1.50, "status":1e5 , "province":[1,2.50], "order_id":12345678901234567890123}': ("12345678901234567890123", "[1,2.50]", "1.50", "1e5"),
        b'{"amount" : {"a":  "}:,", "b":[{}]}\n,"status":true,"province":null,"order_id":"a\\"b:1,"}': ('a"b:1,', None, '{"a":  "}:,", "b":[{}]}', "true"),
        b'{"amount":1.0,"amount":"x","status":"y","status":2.0,"pro\\u0076ince":-0.0}': (None, "-0.0", "x", "2.0"),
        b" {  } ": (None, None, None, None),
        b'{"amount": 1.50': (None, None, None, None),
    }
    rows = events.decode_events(envelope_frame(spark, list(values))).orderBy("kafka_offset").collect()
    assert [(r.order_id, r.province, r.amount, r.status) for r in rows] == list(values.values())


def test_schema_drift_counts_members_by_type(spark):
    # Made-up payloads.
    values = [b'{"amount": 1.50, "extra": [], "extra": {}}', b'{"amount": "1", "Amount": null, "extra": [1], "extra": []}', b"[1]", None]
    found = {(r.field, r.json_type): (r.messages, r.declared) for r in events.event_schema_drift(envelope_frame(spark, values)).collect()}
    assert {k: v for k, v in found.items() if k[1] != "missing"} == {
        ("amount", "number"): (1, True), ("amount", "string"): (1, True), ("Amount", "null"): (1, False),
        ("extra", "array"): (2, False), ("extra", "object"): (1, False),
    }
    assert {k: v for k, v in found.items() if k[1] == "missing"} == {(f, "missing"): (2, True) for f in schemas.EVENT_FIELDS if f != "amount"}


def test_replays_are_grouped_by_exact_bytes(spark):
    values = [b"a", b"a", b"b", b"a", b"b ", None, None]
    got = {(bytes(r.value) if r.value is not None else None): (r.copies, r.first_offset, r.last_offset)
           for r in events.replayed_messages(envelope_frame(spark, values)).collect()}
    assert got == {b"a": (3, 0, 3), None: (2, 5, 6)}


def published(spark, scratch, repeat=1):
    encoded = events.encode_events(text_orders(text_rows(spark)))
    path = os.path.join(scratch, "topic")
    publish_envelopes(encoded, path, repeat=repeat)
    return spark.read.schema(schemas.ENVELOPE).parquet(path)


def test_publish_repeats_and_keeps_keys_in_one_partition(spark, scratch):
    env = published(spark, scratch, repeat=2)
    rows = env.collect()
    assert len(rows) == 2 * len(ROWS)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())


def batch_report(validated):
    return reports.group_report(events.valid_events(validated), ["province"])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_streaming_reports_equal_batch_across_batches_and_restarts(spark, scratch):
    # Every message published twice: counts and sums double, distinct customers stay.
    env = published(spark, scratch, repeat=2)
    expected = rows_of(batch_report(events.validate_events(events.decode_events(env))))
    landing = os.path.join(scratch, "landing")
    first, second = offset_portions(env, 2)

    def validated():
        return validated_stream(read_envelope_stream(spark, landing, max_files_per_trigger=1))

    complete_out, update_out = os.path.join(scratch, "complete"), os.path.join(scratch, "update")
    for portion in (first, second):
        land(portion, landing)
        jobs.start_report_complete(validated(), complete_out, os.path.join(scratch, "ck_complete"))
        jobs.start_report_update(validated(), update_out, os.path.join(scratch, "ck_update"))
    assert rows_of(jobs.last_complete_table(spark, complete_out)) == expected
    assert rows_of(jobs.last_update_rows(spark, update_out)) == expected
    report = {r.province: r for r in jobs.last_complete_table(spark, complete_out).collect()}
    assert report["Bắc Lạc"].total_customers == 1 and report["Bắc Lạc"].total_orders == 4

    emitted = spark.read.parquet(complete_out).select("batch_id").distinct().count()
    jobs.start_report_complete(validated(), complete_out, os.path.join(scratch, "ck_complete"))
    assert spark.read.parquet(complete_out).select("batch_id").distinct().count() == emitted


def test_restarted_report_into_a_new_folder_keeps_its_totals(spark, scratch):
    env = published(spark, scratch, repeat=2)
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    outs = [os.path.join(scratch, "before"), os.path.join(scratch, "after")]
    for portion, out in zip(offset_portions(env, 2), outs):
        land(portion, landing)
        jobs.start_report_update(validated_stream(read_envelope_stream(spark, landing)), out, checkpoint)
    expected = set(rows_of(batch_report(events.validate_events(events.decode_events(env)))))
    assert jobs.last_update_rows(spark, outs[1]).count() > 0
    assert set(rows_of(jobs.last_update_rows(spark, outs[1]))) <= expected


def test_repeats_are_dropped_within_arrow_batches():
    batch = pa.RecordBatch.from_pydict({"province": ["P", "P", None, None, "P"], "customer_id": ["a", "a", "a", "a", ""]})
    got = [r for b in jobs.distinct_in_batches([batch, batch.slice(0, 0)]) for r in b.to_pylist()]
    assert sorted((r["province"] or "-", r["customer_id"]) for r in got) == [("-", "a"), ("P", ""), ("P", "a")]


def test_inspect_and_append_streams_write_each_event_once(spark, scratch):
    env = published(spark, scratch)
    landing = os.path.join(scratch, "landing")
    for portion in offset_portions(env, 3):
        land(portion, landing)
    validated_batch = events.validate_events(events.decode_events(env))

    def validated():
        return validated_stream(read_envelope_stream(spark, landing, max_files_per_trigger=1))

    inspect_out, append_out = os.path.join(scratch, "inspect"), os.path.join(scratch, "append")
    for _ in range(2):
        jobs.start_inspect(validated(), inspect_out, os.path.join(scratch, "ck_inspect"))
        jobs.start_valid_append(validated(), append_out, os.path.join(scratch, "ck_append"))
    assert rows_of(spark.read.parquet(inspect_out)) == rows_of(validated_batch.select(*jobs.INSPECT_COLUMNS))
    appended = spark.read.parquet(append_out)
    assert appended.count() == validated_batch.filter(F.col("error_reason") == "").count()


def test_approx_stream_report_stays_within_bounds(spark, scratch):
    env = published(spark, scratch, repeat=3)
    landing = os.path.join(scratch, "landing")
    land(env, landing)
    out = os.path.join(scratch, "approx")
    jobs.start_report_approx(validated_stream(read_envelope_stream(spark, landing)), out, os.path.join(scratch, "ck"))
    got = {r.province: r for r in jobs.last_complete_table(spark, out, jobs.APPROX_WITH_BATCH).collect()}
    exact = {r.province: r for r in batch_report(events.validate_events(events.decode_events(env))).collect()}
    assert set(got) == set(exact)
    for p, r in exact.items():
        assert abs(got[p].approx_customers - r.total_customers) <= 0.05 * r.total_customers
        assert got[p].total_orders == r.total_orders


def test_one_entry_point_per_mode_with_its_own_checkpoint(spark, scratch):
    env = published(spark, scratch)
    landing = os.path.join(scratch, "landing")
    land(env, landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for mode in jobs.MODES:
        jobs.start_event_stream(read_envelope_stream(spark, landing), mode, out, ck)
    assert sorted(os.listdir(ck)) == sorted(jobs.MODES)
    expected = rows_of(batch_report(events.validate_events(events.decode_events(env))))
    assert rows_of(jobs.last_complete_table(spark, os.path.join(out, "complete"))) == expected
    assert rows_of(jobs.last_update_rows(spark, os.path.join(out, "update"))) == expected


def test_inspect_can_print_to_the_console(spark, scratch, capsys):
    env = published(spark, scratch)
    landing = os.path.join(scratch, "landing")
    land(env, landing)
    query = jobs.start_inspect(validated_stream(read_envelope_stream(spark, landing)), None,
                               os.path.join(scratch, "ck_console"), console=True)
    assert query.lastProgress["numInputRows"] == len(ROWS)
