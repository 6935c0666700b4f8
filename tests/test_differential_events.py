"""Differential tests of event decoding: random payloads, well formed or broken, decode the same
in Spark and in the expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordergate.plans import event_queries
from ordergate.plans.sql_common import DECODED, VALIDATED
from tests.compare import compare_query, duck

# Made-up member values for the tests: clean text, faults, non-ASCII text and non-string JSON.
MEMBER_VALUES = st.sampled_from(
    ["4000000001", "x4000000002", " 4000000003", "C100000001", "Bắc Lạc", "", "238000", "1.2e5", "abc", "paid",
     " Paid ", "2024-02-29", "2023-02-29", "2024-03-01 10:00:00", "2024-03-01T10:00:00", 'say "hi"', None, 5, 1.5,
     True]
)
FIELDS = ["order_id", "customer_id", "province", "amount", "status", "order_date", "updated_at", "event_sent_at"]


@st.composite
def payload(draw):
    members = {f: draw(MEMBER_VALUES) for f in FIELDS if draw(st.booleans()) or f in ("order_id", "amount")}
    if draw(st.booleans()):
        members["channel"] = "web"
    text = json.dumps(members, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["plain", "plain", "plain", "truncated", "list", "twice", "empty", "null", "spaced"]))
    if shape == "truncated":
        return text[: draw(st.integers(min_value=1, max_value=max(1, len(text) - 1)))]
    if shape == "list":
        return "[" + text + "]"
    if shape == "twice":
        return text + text
    if shape == "empty":
        return ""
    if shape == "null":
        return None
    if shape == "spaced":
        return "  " + text + "\n"
    return text


def write_events(payloads) -> str:
    folder = tempfile.mkdtemp(prefix="differential-events-")
    n = len(payloads)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    table = pa.table({
        "key": pa.array([b"k"] * n, pa.binary()),
        "value": pa.array([None if p is None else p.encode("utf-8") for p in payloads], pa.binary()),
        "topic": pa.array(["order_feed"] * n, pa.string()),
        "partition": pa.array([i % 3 for i in range(n)], pa.int32()),
        "offset": pa.array(list(range(n)), pa.int64()),
        "timestamp": pa.array([base + dt.timedelta(minutes=i) for i in range(n)], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(table, os.path.join(folder, "order_events.parquet"))
    return folder


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload(), min_size=1, max_size=30))
def test_decoding_matches_expected_sql_on_random_payloads(spark, payloads):
    folder = write_events(payloads)
    con = duck(folder)
    assert compare_query(event_queries.decode_events(spark, folder), con, DECODED) is None
    assert compare_query(event_queries.validate_events(spark, folder), con, VALIDATED) is None
    assert compare_query(event_queries.undecodable_events(spark, folder), con,
                         event_queries.UNDECODABLE_EVENTS_SQL) is None
