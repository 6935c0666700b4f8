"""Expected-result SQL fragments (DuckDB dialect) shared by the queries' expected-result SQL.

Each query module keeps its own expected-result SQL as a top-level constant named
for what it computes; tests run it in DuckDB over the same tables and compare
with the Spark result.  These fragments state the typing and rule semantics
once: strict grammars by regular expression, then a cast.
"""

# Order id: optional sign and ASCII digits within 64 bits.
ORDER_ID_EXPR = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

# Amount: decimal text after trimming spaces; NaN and infinities by name.
AMOUNT_EXPR = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) "
    "WHEN regexp_full_match(trim({c}, ' '), '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
    "WHEN regexp_full_match(trim({c}, ' '), '[+]?(Inf|Infinity)') THEN CAST('Infinity' AS DOUBLE) "
    "WHEN regexp_full_match(trim({c}, ' '), '-(Inf|Infinity)') THEN CAST('-Infinity' AS DOUBLE) END"
)

# A real yyyy-MM-dd date, years 0001-9999.
DATE_OK_EXPR = (
    "coalesce(regexp_full_match({c}, '[0-9]{{4}}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') "
    "AND substr({c}, 1, 4) <> '0000' AND TRY_CAST({c} AS DATE) IS NOT NULL, false)"
)

DATE_EXPR = "CASE WHEN " + DATE_OK_EXPR + " THEN TRY_CAST({c} AS DATE) END"

# Exactly yyyy-MM-dd HH:mm:ss with a real date and time, as a zone-less timestamp.
WALL_CLOCK_EXPR = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) "
    "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND substr({c}, 1, 4) <> '0000' "
    "THEN TRY_CAST({c} AS TIMESTAMP) END"
)

STATUS_EXPR = "upper(trim({c}, ' '))"
AMOUNT_OK_EXPR = "coalesce({c} > 0, false)"
PROVINCE_OK_EXPR = "coalesce(trim({c}, ' ') <> '', false)"
LEVEL_EXPR = "CASE WHEN {c} >= 500000 THEN 'HIGH' WHEN {c} >= 200000 THEN 'MEDIUM' ELSE 'LOW' END"


def expr(template: str, column: str) -> str:
    return template.format(c=column)


TYPED_ORDERS = f"""
SELECT {expr(ORDER_ID_EXPR, 'order_id')} AS order_id, customer_id, province,
       {expr(AMOUNT_EXPR, 'amount')} AS amount, status, order_date, updated_at
FROM order_rows
"""

TAGGED_FIRST = f"""
SELECT order_id, customer_id, province, amount, {expr(STATUS_EXPR, 'status')} AS status, order_date,
       concat_ws(',',
         CASE WHEN NOT {expr(AMOUNT_OK_EXPR, 'amount')} THEN 'INVALID_AMOUNT' END,
         CASE WHEN NOT {expr(DATE_OK_EXPR, 'order_date')} THEN 'INVALID_DATE' END,
         CASE WHEN NOT {expr(PROVINCE_OK_EXPR, 'province')} THEN 'MISSING_PROVINCE' END) AS error_reason
FROM ({TYPED_ORDERS}) typed
"""

VALID_FIRST = f"""
SELECT order_id, customer_id, province, amount, status, order_date
FROM ({TAGGED_FIRST}) t WHERE error_reason = ''
"""

VERSIONED = f"""
SELECT order_id, customer_id, province, amount, {expr(STATUS_EXPR, 'status')} AS status, order_date, updated_at,
       {expr(WALL_CLOCK_EXPR, 'updated_at')} AS updated_at_ts
FROM ({TYPED_ORDERS}) typed
"""

LATEST = f"""
SELECT * FROM ({VERSIONED}) v
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at_ts DESC NULLS LAST,
  customer_id ASC NULLS LAST, province ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST,
  order_date ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
"""

CUSTOMER_FOUND = (
    "coalesce(EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = {c}), false)"
)

TAGGED_SECOND = f"""
SELECT order_id, customer_id, province, amount, status, order_date, updated_at, updated_at_ts,
       concat_ws(',',
         CASE WHEN NOT {expr(AMOUNT_OK_EXPR, 'amount')} THEN 'INVALID_AMOUNT' END,
         CASE WHEN NOT {expr(DATE_OK_EXPR, 'order_date')} THEN 'INVALID_DATE' END,
         CASE WHEN NOT {expr(CUSTOMER_FOUND, 'l.customer_id')} THEN 'CUSTOMER_NOT_FOUND' END) AS error_reason
FROM ({LATEST}) l
"""

ENRICHED = f"""
SELECT v.customer_id, v.order_id, v.province, v.amount, v.status, v.order_date, v.updated_at, v.updated_at_ts,
       c.customer_name, c.customer_type, {expr(LEVEL_EXPR, 'v.amount')} AS order_level
FROM (SELECT * FROM ({TAGGED_SECOND}) t WHERE error_reason = '') v
LEFT JOIN customer_rows c ON v.customer_id = c.customer_id
"""

REPORT_METRICS = """
count(*) AS total_orders,
count(DISTINCT customer_id) AS total_customers,
sum(amount) AS total_amount,
avg(amount) AS avg_amount,
count(*) FILTER (WHERE status = 'PAID') AS success_orders,
count(*) FILTER (WHERE status = 'CANCELLED') AS failed_orders
"""

EVENT_FIELD_EXPR = (
    "CASE WHEN NOT ok THEN NULL "
    "WHEN json_type(raw_value, '$.\"{f}\"') = 'VARCHAR' THEN json_extract_string(raw_value, '$.\"{f}\"') "
    "WHEN json_type(raw_value, '$.\"{f}\"') = 'NULL' THEN NULL "
    "ELSE CAST(json_extract(raw_value, '$.\"{f}\"') AS VARCHAR) END"
)

EVENT_FIELDS = ["order_id", "customer_id", "province", "amount", "status", "order_date", "updated_at", "event_sent_at"]

DECODED = f"""
SELECT kafka_partition, kafka_offset, kafka_timestamp, raw_value,
       {', '.join(EVENT_FIELD_EXPR.format(f=f) + ' AS ' + f for f in EVENT_FIELDS)}
FROM (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
         decode(value) AS raw_value,
         CASE WHEN coalesce(json_valid(decode(value)), false) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS ok
  FROM order_events
) e
"""

VALIDATED = f"""
SELECT kafka_partition, kafka_offset, kafka_timestamp, raw_value, order_id, customer_id, province, amount, status,
       order_date, updated_at, event_sent_at, order_date_ts, updated_at_ts,
       concat_ws(',',
         CASE WHEN order_id IS NULL THEN 'INVALID_ORDER_ID' END,
         CASE WHEN NOT {expr(AMOUNT_OK_EXPR, 'amount')} THEN 'INVALID_AMOUNT' END,
         CASE WHEN NOT {expr(DATE_OK_EXPR, 'order_date')} THEN 'INVALID_DATE' END,
         CASE WHEN NOT {expr(PROVINCE_OK_EXPR, 'province')} THEN 'MISSING_PROVINCE' END) AS error_reason
FROM (
  SELECT kafka_partition, kafka_offset, kafka_timestamp, raw_value,
         {expr(ORDER_ID_EXPR, 'order_id')} AS order_id, customer_id, province,
         {expr(AMOUNT_EXPR, 'amount')} AS amount, {expr(STATUS_EXPR, 'status')} AS status,
         order_date, updated_at, event_sent_at,
         {expr(DATE_EXPR, 'order_date')} AS order_date_ts,
         {expr(WALL_CLOCK_EXPR, 'updated_at')} AS updated_at_ts
  FROM ({DECODED}) d
) typed
"""
