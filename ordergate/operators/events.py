"""Order events: envelope decoding, validation, encoding and replay detection.

Decoding and validation are plain projections, so the same functions serve a
batch read of the topic and a streaming read.  JSON is parsed JVM-side with
``from_json`` under the declared eight-string payload schema.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate import schemas
from ordergate.functions.parse import normalize_status, to_amount, to_calendar_date, to_order_id, to_wall_clock
from ordergate.functions.rules import error_reason, rules_event_set

ENVELOPE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp"]

# A payload must be one JSON object: text that opens with '{' and closes with '}'
# (JSON white space around it allowed) and that, wrapped in brackets, parses as an
# array of exactly one object.  The wrapped parse is the only JSON parse per message:
# concatenated objects, trailing text and truncation make it fail, and a list of
# several objects gives more than one element.
OBJECT_SHAPE = r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z"

PAYLOAD_LIST = T.ArrayType(schemas.EVENT_PAYLOAD)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(raw) -> Column:
    """The payload parsed as a one-element list of the eight-string event struct."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.from_json(F.concat(F.lit("["), raw, F.lit("]")), PAYLOAD_LIST, STRICT_JSON)


def is_single_object(raw, parsed: Column) -> Column:
    """True when the text has an object's shape and parsed to exactly one element. Never NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    # A list ends at its first closing bracket, so text behind a stray one shows only inside an object.
    whole = F.json_object_keys(F.concat(F.lit('{"v":'), raw, F.lit("}"))).isNotNull()
    return F.coalesce(raw.rlike(OBJECT_SHAPE) & (F.size(parsed) == 1) & whole, F.lit(False))


# A string, a sign, a number or word, or white space of a JSON text.
JSON_TOKEN = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{},:]|[^ \t\r\n"\[\]{},:]++|[ \t\r\n]++'
OTHER_THAN_STRING = r'"[ \t\r\n]*:[ \t\r\n]*[^" \t\r\n]'


def object_members(raw) -> Column:
    """The members of a JSON object's text: an array of name and source, in their order.

    The source is a value's text exactly as written, so numbers keep their digits.  Only for
    texts that are one JSON object.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    start = F.struct(
        F.lit(0).alias("depth"), F.lit("").alias("before"), F.array().cast("array<string>").alias("names"), F.array().cast("array<string>").alias("sources")
    )

    def step(seen: Column, token: Column) -> Column:
        depth = seen["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        # Outside of nested values, a colon ends a name, and a comma or the last brace a value.
        colon = (seen["depth"] == 1) & (token == ":") & (F.size(seen["names"]) == F.size(seen["sources"]))
        ends = ((seen["depth"] == 1) & (token == ",")) | ((depth == 0) & (F.size(seen["names"]) > F.size(seen["sources"])))
        text = F.btrim(seen["before"], F.lit(" \t\r\n"))
        opens = (seen["depth"] == 0) & (token == "{")
        return F.struct(
            depth.alias("depth"),
            F.when(colon | ends | opens, "").otherwise(F.concat(seen["before"], token)).alias("before"),
            F.when(colon, F.array_append(seen["names"], text)).otherwise(seen["names"]).alias("names"),
            F.when(ends, F.array_append(seen["sources"], text)).otherwise(seen["sources"]).alias("sources"),
        )

    tokens = F.regexp_extract_all(raw, F.lit(JSON_TOKEN), F.lit(0))
    # The names are JSON strings; parsing them together undoes their escapes.
    names = lambda found: F.from_json(F.concat(F.lit("["), F.array_join(found["names"], ","), F.lit("]")), "array<string>")
    pair = lambda name, source: F.named_struct(F.lit("name"), name, F.lit("source"), source)
    return F.aggregate(tokens, start, step, lambda found: F.zip_with(names(found), found["sources"], pair))


def _source_of(members: Column, name: str) -> Column:
    """The source of the last member of this name if it is neither a string nor null."""
    found = F.try_element_at(F.filter(members, lambda m: m["name"] == name), F.lit(-1))["source"]
    return F.when(~found.startswith('"') & (found != "null"), found)


VALIDATED_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "raw_value",
    "order_id",
    "customer_id",
    "province",
    "amount",
    "status",
    "order_date",
    "updated_at",
    "event_sent_at",
    "order_date_ts",
    "updated_at_ts",
    "error_reason",
]


def decode_events(envelopes: DataFrame) -> DataFrame:
    """Envelope position, UTF-8 payload text and its eight string fields; key dropped.

    A payload that is not one JSON object yields eight NULL fields.  A member
    that is a JSON string gives its text; null or missing gives NULL; any other
    JSON value gives its JSON text exactly as written.
    """
    with_raw = envelopes.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("value").cast("string").alias("raw_value"),
    )
    parsed = with_raw.withColumn("_list", parse_payload("raw_value"))
    # The parser prints numbers and nested values anew, so messages that hold any are also read as written.
    members = F.when(F.col("raw_value").rlike(OTHER_THAN_STRING), object_members("raw_value"))
    found = F.array(F.struct(F.col("_list")[0].alias("event"), members.alias("members")))
    single = F.when(is_single_object("raw_value", F.col("_list")), found)
    # Exploding keeps later filters and columns from copying what was exploded into themselves, once per use.
    opened = parsed.select(*ENVELOPE_COLUMNS, "raw_value", F.explode_outer(single).alias("_found"))
    event, members = F.col("_found.event"), F.col("_found.members")
    written = F.struct(*[F.coalesce(_source_of(members, f), event[f]).alias(f) for f in schemas.EVENT_FIELDS])
    texts = F.array(F.when(members.isNull(), event).otherwise(written))
    fields = opened.select(*ENVELOPE_COLUMNS, "raw_value", F.explode_outer(texts).alias("_event"))
    return fields.select(*ENVELOPE_COLUMNS, "raw_value", *[F.col("_event")[f].alias(f) for f in schemas.EVENT_FIELDS])


def _json_type(source: Column) -> Column:
    """The JSON type of a value's source text, told by its first sign."""
    first = F.substring(source, 1, 1)
    return (
        F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
        .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number")
    )


def event_schema_drift(envelopes: DataFrame) -> DataFrame:
    """Which members the messages really carry, by name and JSON type, against the declared fields.

    A declared field that a message lacks counts as 'missing'.  Undecodable messages count nowhere.
    """
    raw = envelopes.select("timestamp", F.col("value").cast("string").alias("raw_value"))
    decodable = raw.where(is_single_object("raw_value", parse_payload("raw_value"))).withColumn("_members", object_members("raw_value"))
    entry = lambda name, json_type: F.named_struct(F.lit("field"), name, F.lit("json_type"), json_type)
    names = F.transform("_members", lambda m: m["name"])
    missing = F.transform(F.array_except(F.array(*map(F.lit, schemas.EVENT_FIELDS)), names), lambda name: entry(name, F.lit("missing")))
    found = F.array_distinct(F.transform("_members", lambda m: entry(m["name"], _json_type(m["source"]))))
    entries = decodable.select("timestamp", F.explode(F.concat(found, missing)).alias("_entry"))
    return entries.groupBy("_entry.field", "_entry.json_type").agg(
        F.first(F.col("_entry.field").isin(schemas.EVENT_FIELDS)).alias("declared"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def undecodable_events(envelopes: DataFrame) -> DataFrame:
    """Messages whose payload is missing or not one JSON object."""
    with_raw = envelopes.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").cast("string").alias("raw_value"),
    )
    return with_raw.filter(~is_single_object("raw_value", parse_payload("raw_value")))


def validate_events(decoded: DataFrame) -> DataFrame:
    """Type, normalise and tag decoded events with the event rule set (id, amount, date, province)."""
    typed = decoded.select(
        *ENVELOPE_COLUMNS,
        "raw_value",
        to_order_id("order_id").alias("order_id"),
        "customer_id",
        "province",
        to_amount("amount").alias("amount"),
        normalize_status("status").alias("status"),
        "order_date",
        "updated_at",
        "event_sent_at",
        to_calendar_date("order_date").alias("order_date_ts"),
        to_wall_clock("updated_at").alias("updated_at_ts"),
    )
    return typed.withColumn("error_reason", error_reason(rules_event_set())).select(*VALIDATED_COLUMNS)


def valid_events(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("error_reason") == "")


def utc_wall_clock(ts: Column) -> Column:
    """An instant's UTC date and time without a zone.

    Counted from the epoch: a detour over local time would go wrong at clock changes.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_iso(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC with microseconds and offset, whatever the session zone."""
    wall = utc_wall_clock(ts).cast("string")
    fraction = F.lpad(F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(wall, 1, 10), F.lit("T"), F.substring(wall, 12, 8), F.lit("."), fraction, F.lit("+00:00"))


def encode_events(text: DataFrame, key: str = "order_id", sent_at: _dt.datetime | Column | None = None) -> DataFrame:
    """(key, value) messages: UTF-8 key text and a UTF-8 JSON object of strings.

    ``text`` holds the seven export columns with no NULLs (see
    sources.orders.text_orders); ``event_sent_at`` is the encoding time in UTC,
    or ``sent_at`` when given (an injectable clock for reproducible output).
    """
    if sent_at is None:
        stamp = F.current_timestamp()
    elif isinstance(sent_at, Column):
        stamp = sent_at
    else:
        stamp = F.lit(sent_at)
    payload = F.struct(*[F.col(c) for c in schemas.ORDER_TEXT_COLUMNS], utc_iso(stamp).alias("event_sent_at"))
    return text.select(
        F.col(key).cast("binary").alias("key"),
        F.to_json(payload).cast("binary").alias("value"),
    )


def carried_orders(envelopes: DataFrame) -> DataFrame:
    """The order texts of every readable message; a missing field counts as ''."""
    columns = schemas.ORDER_TEXT.fieldNames()
    decoded = decode_events(envelopes)
    # Only a message without any field may be undecodable, so no other is parsed again.
    some_field = F.coalesce(*columns).isNotNull()
    readable = decoded.where(some_field | is_single_object("raw_value", parse_payload("raw_value")))
    return readable.select(*[F.coalesce(c, F.lit("")).alias(c) for c in columns])


def missing_orders(orders: DataFrame, carried: DataFrame) -> DataFrame:
    """The different order texts that are not among the ``carried`` ones.

    Both sides are merged in one aggregation, so that repeated orders and replays cost nothing.
    """
    columns = schemas.ORDER_TEXT.fieldNames()
    both = orders.select(*columns, F.lit(False).alias("_sent")).unionByName(carried.select(*columns, F.lit(True).alias("_sent")))
    return both.groupBy(*columns).agg(F.max("_sent").alias("_sent")).where(~F.col("_sent")).drop("_sent")


def unpublished_orders(orders: DataFrame, envelopes: DataFrame) -> DataFrame:
    """The different order texts that no message carries yet, all fields being the same texts."""
    return missing_orders(orders, carried_orders(envelopes))


def replayed_messages(envelopes: DataFrame) -> DataFrame:
    """Messages stored more than once in a partition: same key and payload bytes at several offsets."""
    return (
        envelopes.groupBy(F.col("partition").alias("kafka_partition"), "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .filter(F.col("copies") > 1)
    )


def arrival_delay_seconds() -> Column:
    """Seconds from an event's version time (a UTC wall-clock time) to its arrival on the topic.

    The arrival instant is turned into UTC wall-clock time first, so the
    result does not depend on the session time zone.
    """
    arrival_utc = utc_wall_clock(F.col("kafka_timestamp"))
    return F.timestamp_diff("MICROSECOND", F.col("updated_at_ts"), arrival_utc) / 1e6


def late_events(validated: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Valid events that arrived more than ``max_delay_hours`` after their version time,
    counted per province and UTC arrival day, with the longest delay in hours."""
    delayed = valid_events(validated).filter(F.col("updated_at_ts").isNotNull()).select(
        "province",
        F.to_date(utc_wall_clock(F.col("kafka_timestamp"))).alias("arrival_date"),
        (arrival_delay_seconds() / 3600.0).alias("delay_hours"),
    )
    late = delayed.filter(F.col("delay_hours") > max_delay_hours)
    return late.groupBy("province", "arrival_date").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
