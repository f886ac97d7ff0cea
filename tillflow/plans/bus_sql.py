r"""DuckDB SQL stating what each bus job returns, over views ``tx_messages``,
``offset_log`` and ``transactions``.

``_DECODED`` spells out the decoding rules in SQL: a value that is not one
JSON object gives an all-null row; strings are kept as sent; amount is a JSON
number or the string "NaN"; quantity a JSON integer within int range; event
time ISO 8601 with ``T`` or a space, up to six fraction digits and an optional
``Z`` or ``+hh:mm`` (UTC when absent). Tests compare every bus job with these.
"""

from tillflow.plans import batch_sql as B

# Accepted event-time text, as in tillflow.functions.eventtime.
_TS_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET_RE = r"(Z|[+-]\d{2}:\d{2})$"


def _text(key: str) -> str:
    return (
        f"CASE json_type(j, '$.{key}') WHEN 'VARCHAR' THEN json_extract_string(j, '$.{key}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.{key}') AS VARCHAR) END"
    )


_AMOUNT = (
    "CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
    "THEN CAST(json_extract(j, '$.amount') AS DOUBLE) "
    "WHEN json_type(j, '$.amount') = 'VARCHAR' AND json_extract_string(j, '$.amount') = 'NaN' "
    "THEN CAST('NaN' AS DOUBLE) END"
)
_QUANTITY = (
    "CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(j, '$.quantity') AS INTEGER) END"
)
_TS_TEXT = "json_extract_string(j, '$.timestamp')"
_TIMESTAMP = (
    f"CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' "
    f"AND regexp_full_match({_TS_TEXT}, '{_TS_RE}') "
    f"THEN TRY_CAST(replace({_TS_TEXT}, ' ', 'T') || "
    f"CASE WHEN regexp_matches({_TS_TEXT}, '{_OFFSET_RE}') THEN '' ELSE 'Z' END "
    f"AS TIMESTAMPTZ) END"
)

_FIELDS = (
    "transaction_id, user_id, city, category, amount, quantity, payment_method, \"timestamp\""
)

_DECODED = f"""
raw AS (
  SELECT topic, partition, "offset", "timestamp" AS bus_time,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM tx_messages),
obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS j
  FROM raw),
decoded AS (
  SELECT topic, partition, "offset", bus_time,
         {_text('transaction_id')} AS transaction_id,
         {_text('user_id')} AS user_id,
         {_text('city')} AS city,
         {_text('category')} AS category,
         {_AMOUNT} AS amount,
         {_QUANTITY} AS quantity,
         {_text('payment_method')} AS payment_method,
         {_TIMESTAMP} AS "timestamp"
  FROM obj)"""

# Decoded bus rows under the name the batch statements read.
_AS_TRANSACTIONS = f"WITH {_DECODED},\ntransactions AS (SELECT {_FIELDS} FROM decoded)\n"

DECODE_TRANSACTIONS_SQL = f"""WITH {_DECODED}
SELECT partition, "offset", {_FIELDS} FROM decoded
"""

UNION_BATCHES_SQL = f"""WITH {_DECODED}
SELECT {_FIELDS} FROM transactions
UNION ALL
SELECT {_FIELDS} FROM decoded
"""

INGEST_RATE_SQL = f"""
SELECT partition, {B.window_start_sql('"timestamp"', 60)} AS minute_start,
       COUNT(*) AS records, CAST(COALESCE(SUM(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM tx_messages GROUP BY 1, 2
"""

STREAM_INGEST_SQL = f"""WITH {_DECODED}
SELECT {_FIELDS} FROM decoded
"""

STREAM_WINDOWED_REVENUE_SQL = _AS_TRANSACTIONS + B.WINDOWED_REVENUE_SQL

HIGH_TICKET_ALERTS_SQL = f"""WITH {_DECODED}
SELECT partition, "offset", {_FIELDS} FROM decoded WHERE amount > 1000 AND NOT isnan(amount)
"""

LAND_BY_EVENT_DATE_SQL = f"""WITH {_DECODED}
SELECT {_FIELDS}, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM decoded
"""

RESUME_INGEST_SQL = f"""WITH {_DECODED},
log AS (SELECT DISTINCT * FROM offset_log),
points AS (
  SELECT topic, partition,
         COALESCE(MIN(CASE WHEN NOT committed THEN start_offset END),
                  MAX(CASE WHEN committed THEN end_offset END)) AS redo_start
  FROM log GROUP BY topic, partition)
SELECT {_FIELDS} FROM decoded d LEFT JOIN points p USING (topic, partition)
WHERE p.redo_start IS NULL OR d."offset" >= p.redo_start
"""

_MARKED = f"""WITH {_DECODED},
log AS (SELECT DISTINCT batch_id, topic, partition, start_offset, end_offset FROM offset_log),
placed AS (
  SELECT d.*, l.batch_id FROM decoded d JOIN log l
    ON d.topic = l.topic AND d.partition = l.partition
   AND d."offset" >= l.start_offset AND d."offset" < l.end_offset),
batch_max AS (
  SELECT b.batch_id, m.mx FROM (SELECT DISTINCT batch_id FROM log) b
  LEFT JOIN (SELECT batch_id, MAX("timestamp") AS mx FROM placed GROUP BY batch_id) m
  USING (batch_id)),
watermarks AS (
  SELECT batch_id,
         MAX(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL '1 minute' AS watermark
  FROM batch_max),
marked AS (
  SELECT p.*, w.watermark,
         {B.window_start_sql('p."timestamp"', 60)} AS window_start,
         COALESCE({B.window_start_sql('p."timestamp"', 60)} + INTERVAL '1 minute'
                  <= w.watermark, FALSE) AS late
  FROM placed p LEFT JOIN watermarks w USING (batch_id)
  WHERE p."timestamp" IS NOT NULL)
"""

_KEPT_WINDOWS = B.WINDOWED_REVENUE_SQL.replace(
    "FROM transactions", "FROM marked"
).replace('WHERE "timestamp" IS NOT NULL', "WHERE NOT late")

STREAM_WINDOWED_REVENUE_UPDATE_SQL = _MARKED + _KEPT_WINDOWS

STREAM_WINDOWED_REVENUE_APPEND_SQL = (
    _MARKED
    + "SELECT * FROM ("
    + _KEPT_WINDOWS
    + """) w
WHERE w.window_end <= (SELECT MAX("timestamp") FROM marked) - INTERVAL '1 minute'
"""
)

LATE_ROW_AUDIT_SQL = (
    _MARKED
    + """SELECT partition, "offset", batch_id, "timestamp" AS event_time, window_start,
       watermark, category, amount
FROM marked WHERE late
"""
)

LIVE_DASHBOARD_STATS_SQL = _AS_TRANSACTIONS + B.DASHBOARD_STATS_SQL
LIVE_DASHBOARD_CATEGORIES_SQL = _AS_TRANSACTIONS + B.DASHBOARD_CATEGORIES_SQL
LIVE_DASHBOARD_CITIES_SQL = _AS_TRANSACTIONS + B.DASHBOARD_CITIES_SQL
LIVE_DASHBOARD_PAYMENTS_SQL = _AS_TRANSACTIONS + B.DASHBOARD_PAYMENTS_SQL
LIVE_TOP_TRANSACTIONS_SQL = _AS_TRANSACTIONS + B.DASHBOARD_TOP_TRANSACTIONS_SQL

DUPLICATE_TRANSACTIONS_SQL = f"""WITH {_DECODED},
src AS (SELECT d.*, m.value FROM decoded d
        JOIN tx_messages m ON d.topic = m.topic AND d.partition = m.partition AND d."offset" = m."offset"),
per_id AS (
  SELECT transaction_id, COUNT(*) AS records, MIN(bus_time) AS first_seen, MAX(bus_time) AS last_seen,
         MIN(value) AS vmin, MAX(value) AS vmax, MIN(amount) AS amin, MAX(amount) AS amax,
         COUNT(amount) AS acount, COUNT(CASE WHEN isnan(amount) THEN 1 END) AS anan
  FROM src WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT transaction_id, records, first_seen, last_seen,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 1e6 AS span_seconds,
       COALESCE(vmin = vmax, FALSE) AS same_bytes,
       COALESCE(amin <> amax, FALSE) OR (acount > 0 AND acount < records)
         OR (anan > 0 AND anan < acount) AS amount_changed
FROM per_id WHERE records > 1
"""

# The refresh's statement over the decoded bus: its WITH list joins the decode steps.
LIVE_DASHBOARD_SQL = (
    _AS_TRANSACTIONS.rstrip() + ",\n" + B.DASHBOARD_REFRESH_SQL.lstrip().removeprefix("WITH ")
)

_DELAY_S = '(epoch_us(bus_time) - epoch_us("timestamp")) / 1e6'
_RULES = [
    ("high_amount", "amount > 1000 AND NOT isnan(amount)"),
    ("refund", "amount < 0"),
    ("bad_quantity", "quantity <= 0 OR quantity > 100"),
    ("unreadable_amount", "amount IS NULL OR isnan(amount)"),
    ("unreadable_time", '"timestamp" IS NULL'),
    ("very_late", f"{_DELAY_S} > 86400"),
    ("ahead_of_send", f"{_DELAY_S} < -300"),
]
_REASONS = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _RULES)
    + "], lambda r: r IS NOT NULL)"
)

FRAUD_DETECTION_SQL = f"""WITH {_DECODED},
flagged AS (
  SELECT partition, "offset", transaction_id, user_id, amount, quantity, "timestamp",
         bus_time AS bus_timestamp, {_REASONS} AS reasons
  FROM decoded)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

INGEST_AUDIT_SQL = f"""WITH {_DECODED},
found AS (
  SELECT l.batch_id, COUNT(*) AS records,
         COUNT(CASE WHEN COALESCE(transaction_id, user_id, city, category, CAST(amount AS VARCHAR),
                                  CAST(quantity AS VARCHAR), payment_method, CAST("timestamp" AS VARCHAR))
                         IS NULL THEN 1 END) AS broken,
         SUM(epoch_us(l.trigger_time) - epoch_us(d.bus_time)) AS waited,
         MAX(epoch_us(l.trigger_time) - epoch_us(d.bus_time)) AS longest
  FROM decoded d JOIN offset_log l ON d.topic = l.topic AND d.partition = l.partition
   AND d."offset" >= l.start_offset AND d."offset" < l.end_offset
  GROUP BY l.batch_id),
planned AS (
  SELECT batch_id, BOOL_AND(committed) AS committed,
         CAST(SUM(end_offset - start_offset) AS BIGINT) AS planned_records
  FROM offset_log GROUP BY batch_id)
SELECT p.batch_id, p.committed, p.planned_records, COALESCE(records, 0) AS records,
       p.planned_records - COALESCE(records, 0) AS lost_records, COALESCE(broken, 0) AS broken_records,
       CAST(waited AS DOUBLE) / (records * 1e6) AS mean_wait_s, longest / 1e6 AS max_wait_s
FROM planned p LEFT JOIN found f ON p.batch_id = f.batch_id
"""

CURATED_INGEST_SQL = f"""WITH {_DECODED},
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY transaction_id) AS versions,
         ROW_NUMBER() OVER (PARTITION BY transaction_id
                            ORDER BY bus_time DESC, partition DESC, "offset" DESC) AS place
  FROM decoded
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND "timestamp" IS NOT NULL)
SELECT partition, "offset", {_FIELDS}, versions FROM ranked WHERE place = 1
"""


def one_spelling_sql(rows: str, column: str) -> str:
    """Query of ``spelling, label``: each spelling in a column and the most frequent one of its label."""
    shared = f"nfc_normalize(lower(nfc_normalize(trim({column}, E' \\t\\n\\r'))))"
    return f"""
  SELECT spelling, first_value(spelling) OVER (PARTITION BY shared ORDER BY n DESC, spelling) AS label
  FROM (SELECT {column} AS spelling, {shared} AS shared, COUNT(*) AS n
        FROM {rows} WHERE {column} IS NOT NULL GROUP BY ALL)"""


WAREHOUSE_LOAD_SQL = f"""WITH {_DECODED},
sales AS (SELECT {_FIELDS} FROM transactions UNION ALL SELECT {_FIELDS} FROM decoded),
cities AS ({one_spelling_sql('sales', 'city')}),
categories AS ({one_spelling_sql('sales', 'category')}),
methods AS ({one_spelling_sql('sales', 'payment_method')})
SELECT transaction_id, user_id, c.label AS city, k.label AS category, amount, quantity,
       m.label AS payment_method, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM sales
LEFT JOIN cities c ON c.spelling = city
LEFT JOIN categories k ON k.spelling = category
LEFT JOIN methods m ON m.spelling = payment_method
"""

VISIT_LOG_SQL = """
WITH known AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, COUNT(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit
  FROM known)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS events,
       COUNT(*) FILTER (event_type = 'view') AS views,
       COUNT(*) FILTER (event_type = 'click') AS clicks,
       COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""

RETRY_FREE_INGEST_SQL = f"""WITH {_DECODED}
SELECT {', '.join(f'd.{f.strip()}' for f in _FIELDS.split(','))}
FROM decoded d JOIN tx_messages m USING (topic, partition, "offset")
QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY m.value ORDER BY "offset") = 1
"""

PURCHASE_BURSTS_SQL = f"""WITH {_DECODED},
sent AS (
  SELECT user_id, transaction_id, MIN(bus_time) AS sent_at FROM decoded
  WHERE user_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM sent
QUALIFY COUNT(*) OVER (PARTITION BY user_id ORDER BY sent_at
                       RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) >= 5
"""

PURCHASE_ATTRIBUTION_SQL = """
SELECT p.event_id, p.user_id, p.ts AS purchase_ts, p.value,
       t.event_id AS touch_id, t.event_type AS touch_type, t.ts AS touch_ts
FROM events p LEFT JOIN LATERAL (
  SELECT event_id, event_type, ts FROM events e
  WHERE e.user_id = p.user_id AND e.event_type IN ('view', 'click')
    AND e.ts < p.ts AND e.ts >= p.ts - INTERVAL 24 HOUR
  ORDER BY ts DESC, event_id DESC, event_type LIMIT 1) t ON true
WHERE p.event_type = 'purchase' AND p.user_id IS NOT NULL AND p.ts IS NOT NULL
"""

REVENUE_WATCH_SQL = f"""WITH {_DECODED},
sent AS (
  SELECT bus_time, amount, nfc_normalize(lower(nfc_normalize(trim(category, E' \\t\\n\\r')))) AS category,
         transaction_id IS NOT NULL AND COALESCE(bus_time - lag(bus_time) OVER (
           PARTITION BY transaction_id ORDER BY bus_time, partition, "offset") <= INTERVAL 10 MINUTE, false) AS retry
  FROM decoded WHERE amount IS NOT NULL AND NOT isnan(amount)),
minutes AS (
  SELECT category, epoch_us(bus_time) // 60000000 AS sold_in, SUM(TRY_CAST(amount AS DECIMAL(18,6))) AS revenue,
         COUNT(*) AS sales
  FROM sent WHERE NOT retry GROUP BY ALL),
hours AS (
  SELECT category, sold_in + wait + back AS minute, back > 0 AS earlier, SUM(revenue) AS revenue, SUM(sales) AS sales
  FROM minutes, range(1, 61) w(wait), (VALUES (0), (1440)) b(back) GROUP BY ALL)
SELECT to_timestamp(minute * 60) AS minute, category,
       CAST(COALESCE(SUM(revenue) FILTER (NOT earlier), 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(SUM(sales) FILTER (NOT earlier), 0) AS BIGINT) AS sales,
       CAST(COALESCE(SUM(revenue) FILTER (earlier), 0) AS DOUBLE) AS revenue_day_before,
       CAST(COALESCE(SUM(sales) FILTER (earlier), 0) AS BIGINT) AS sales_day_before
FROM hours WHERE minute <= (SELECT epoch_us(MAX(bus_time)) // 60000000 + 1 FROM decoded)
GROUP BY hours.minute, category
"""

MESSAGE_FIELDS_SQL = f"""WITH RECURSIVE {_DECODED},
found AS (
  SELECT partition, "offset", bus_time, CAST(NULL AS VARCHAR) AS field, j FROM obj WHERE j IS NOT NULL
  UNION ALL
  SELECT partition, "offset", bus_time, concat_ws('.', field, entry.key), entry.value
  FROM (SELECT *, unnest(map_entries(CAST(j AS MAP(VARCHAR, JSON)))) AS entry FROM found
        WHERE json_type(j) = 'OBJECT')),
typed AS (
  SELECT DISTINCT partition, "offset", bus_time, field, CASE COALESCE(json_type(j), 'NULL')
         WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM found WHERE field IS NOT NULL)
SELECT field, json_type, COUNT(*) AS records, MIN(bus_time) AS first_seen, MAX(bus_time) AS last_seen
FROM typed GROUP BY 1, 2
"""
