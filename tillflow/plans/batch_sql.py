"""DuckDB SQL stating what each batch job returns, over a view named ``transactions``.

Tests run these next to the Spark jobs and compare the results as multisets.
Money follows the same exact rules as the jobs: amounts as DECIMAL(18,6) (NaN
becomes NULL), sums exact, means as micro-unit sum over micro-unit count, and
rounded means by integer arithmetic on those micro units.
"""

# Exact decimal amount; NaN and infinity become NULL.
_M = "TRY_CAST(amount AS DECIMAL(18,6))"
_SUM = f"SUM({_M})"
_CNT = f"COUNT({_M})"
_EXACT = f"CAST({_SUM} AS DOUBLE)"
_MEAN = f"(CAST({_SUM} * 1000000 AS DOUBLE) / NULLIF(CAST({_CNT} * 1000000 AS DOUBLE), 0))"
_ROUND_UP = f"CAST(ROUND({_SUM}, 2) AS DOUBLE)"
_AMOUNT_OR_NULL = "CASE WHEN NOT isnan(amount) THEN amount END"

# Calendar fields of the UTC event time, whatever the session time zone.
_UTC_TS = 'timezone(\'UTC\', "timestamp")'
_UTC_HOUR = f"CAST(hour({_UTC_TS}) AS INTEGER)"
_UTC_DATE = f"CAST({_UTC_TS} AS DATE)"


def window_start_sql(column: str, seconds: int) -> str:
    """Start of the epoch-aligned window of ``seconds`` holding ``column`` (TIMESTAMPTZ)."""
    return f"to_timestamp(CAST(floor(epoch_us({column}) / {seconds * 1_000_000}) AS BIGINT) * {seconds})"


def _mean_half_up(s: str, n: str) -> str:
    """Mean of micro-unit sum ``s`` over count ``n``, rounded half away from zero."""
    return (
        f"(CASE WHEN {n} > 0 THEN CAST((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
        f"((abs({s}) * 2 + {n} * 10000) // ({n} * 20000)) AS DOUBLE) / 100 END)"
    )


def _mean_half_even(s: str, n: str) -> str:
    """Mean of micro-unit sum ``s`` over count ``n``, rounded half to even."""
    q = f"(abs({s}) // ({n} * 10000))"
    r2 = f"((abs({s}) % ({n} * 10000)) * 2)"
    bump = f"(CASE WHEN {r2} > {n} * 10000 THEN 1 WHEN {r2} < {n} * 10000 THEN 0 ELSE {q} % 2 END)"
    return (
        f"(CASE WHEN {n} > 0 THEN CAST((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
        f"({q} + {bump}) AS DOUBLE) / 100 END)"
    )


_MICRO = f"CAST({_SUM} * 1000000 AS HUGEINT)"
_MEAN_UP = _mean_half_up(_MICRO, _CNT)
_MEAN_EVEN = _mean_half_even(_MICRO, _CNT)


def _distinct_with_null(c: str) -> str:
    return (
        f"(COUNT(DISTINCT {c}) + COALESCE(MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0))"
    )


OVERVIEW_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_transactions,
       {_distinct_with_null('user_id')} AS total_users,
       {_distinct_with_null('city')} AS total_cities,
       {_distinct_with_null('category')} AS total_categories
FROM transactions
"""

GLOBAL_STATS_SQL = f"""
SELECT {_EXACT} AS revenue_total,
       {_MEAN} AS avg_amount,
       MAX({_AMOUNT_OR_NULL}) AS max_amount,
       MIN({_AMOUNT_OR_NULL}) AS min_amount,
       AVG(quantity) AS avg_quantity,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM transactions
"""

CATEGORY_BREAKDOWN_SQL = f"""
SELECT category, {_ROUND_UP} AS revenue, COUNT(*) AS transactions,
       {_MEAN_UP} AS avg_amount, CAST(SUM(quantity) AS BIGINT) AS items_sold
FROM transactions GROUP BY category
ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST
"""

CITY_BREAKDOWN_SQL = f"""
SELECT city, {_ROUND_UP} AS revenue, COUNT(*) AS transactions, {_MEAN_UP} AS avg_amount
FROM transactions GROUP BY city
ORDER BY revenue DESC NULLS LAST, city ASC NULLS LAST
"""

PAYMENT_BREAKDOWN_SQL = f"""
SELECT payment_method, COUNT(*) AS transactions, {_ROUND_UP} AS revenue
FROM transactions GROUP BY payment_method
ORDER BY transactions DESC NULLS LAST, payment_method ASC NULLS LAST
"""

CITY_CATEGORY_BREAKDOWN_SQL = f"""
SELECT city, category, {_ROUND_UP} AS revenue, COUNT(*) AS transactions,
       {_MEAN_UP} AS avg_amount, CAST(SUM(quantity) AS BIGINT) AS items_sold
FROM transactions GROUP BY city, category
"""

USER_SPEND_SQL = f"""
SELECT user_id, COUNT(*) AS transactions, {_ROUND_UP} AS total_spent
FROM transactions GROUP BY user_id
ORDER BY total_spent DESC NULLS LAST, user_id ASC NULLS LAST
"""

TOP_USERS_SQL = USER_SPEND_SQL + "LIMIT 10\n"

TOP_CATEGORIES_SQL = f"""
SELECT category, revenue, transactions FROM ({CATEGORY_BREAKDOWN_SQL}) LIMIT 3
"""

# Row order of the "largest amount" lists: amount (NaN as NULL) descending,
# then the id, then every other column ascending; NULLs last throughout.
_LARGEST_ORDER = """
ORDER BY CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST,
         transaction_id ASC NULLS LAST, user_id ASC NULLS LAST, city ASC NULLS LAST,
         category ASC NULLS LAST, quantity ASC NULLS LAST, payment_method ASC NULLS LAST,
         "timestamp" ASC NULLS LAST
"""

_LATEST_ORDER = """
ORDER BY "timestamp" DESC NULLS LAST, transaction_id ASC NULLS LAST, user_id ASC NULLS LAST,
         city ASC NULLS LAST, category ASC NULLS LAST,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END ASC NULLS LAST,
         quantity ASC NULLS LAST, payment_method ASC NULLS LAST
"""

TOP_TRANSACTIONS_SQL = f"""
SELECT transaction_id, user_id, city, category, amount, quantity, payment_method
FROM transactions {_LARGEST_ORDER} LIMIT 10
"""


def _best(key: str) -> str:
    return f"""
SELECT {key}, {_EXACT} AS revenue FROM transactions GROUP BY {key}
ORDER BY {_SUM} DESC NULLS LAST, {key} ASC NULLS LAST LIMIT 1
"""


BEST_CATEGORY_SQL = _best("category")
BEST_CITY_SQL = _best("city")


def _summary(keys: str, source: str) -> str:
    """Thirteen headline values per ``keys`` (empty for one row overall)."""
    by = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    join_on = f"USING ({keys})" if keys else "ON TRUE"

    def best(key: str) -> str:
        grp = f"{keys}, {key}" if keys else key
        return f"""(
  SELECT {sel}{key} AS best_{key}, CAST(rev AS DOUBLE) AS best_{key}_revenue FROM (
    SELECT {sel}{key}, {_SUM} AS rev,
           ROW_NUMBER() OVER ({part} ORDER BY {_SUM} DESC NULLS LAST, {key} ASC NULLS LAST) AS rn
    FROM src GROUP BY {grp}) WHERE rn = 1)"""

    return f"""
WITH src AS ({source}),
stats AS (
  SELECT {sel}COUNT(*) AS total_transactions,
         {_distinct_with_null('user_id')} AS total_users,
         {_distinct_with_null('city')} AS total_cities,
         {_distinct_with_null('category')} AS total_categories,
         {_EXACT} AS revenue_total, {_MEAN} AS avg_amount,
         MAX({_AMOUNT_OR_NULL}) AS max_amount, MIN({_AMOUNT_OR_NULL}) AS min_amount,
         CAST(SUM(quantity) AS BIGINT) AS items_sold
  FROM src {by})
SELECT {sel}total_transactions, total_users, total_cities, total_categories,
       revenue_total, avg_amount, max_amount, min_amount,
       best_category, best_category_revenue, best_city, best_city_revenue, items_sold
FROM stats
LEFT JOIN {best('category')} bc {join_on}
LEFT JOIN {best('city')} bt {join_on}
"""


REPORT_SUMMARY_SQL = _summary("", "SELECT * FROM transactions")
DAILY_REPORT_SUMMARY_SQL = _summary(
    "event_date",
    f'SELECT *, {_UTC_DATE} AS event_date FROM transactions '
    'WHERE "timestamp" IS NOT NULL',
)

_REV0 = f"COALESCE({_SUM}, 0)"

DASHBOARD_STATS_SQL = f"""
SELECT COUNT(*) AS total_transactions,
       COUNT(DISTINCT user_id) AS total_users,
       COUNT(DISTINCT city) AS total_cities,
       COUNT(DISTINCT category) AS total_categories,
       CAST(round_even({_REV0}, 2) AS DOUBLE) AS revenue_total,
       {_MEAN_EVEN} AS avg_amount,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity
FROM transactions
"""

DASHBOARD_CATEGORIES_SQL = f"""
SELECT category, CAST(round_even({_REV0}, 2) AS DOUBLE) AS revenue,
       COUNT(transaction_id) AS transactions
FROM transactions WHERE category IS NOT NULL GROUP BY category
ORDER BY {_REV0} DESC, category
"""

DASHBOARD_CITIES_SQL = f"""
SELECT city, CAST(round_even({_REV0}, 2) AS DOUBLE) AS revenue
FROM transactions WHERE city IS NOT NULL GROUP BY city
ORDER BY {_REV0} DESC, city
"""

DASHBOARD_PAYMENTS_SQL = f"""
SELECT payment_method, COUNT(transaction_id) AS transactions,
       CAST(round_even({_REV0}, 2) AS DOUBLE) AS revenue
FROM transactions WHERE payment_method IS NOT NULL GROUP BY payment_method
ORDER BY transactions DESC, payment_method
"""

_SHOWN_AMOUNT = (
    "CASE WHEN isnan(amount) THEN amount "
    f"ELSE CAST(round_even({_M}, 2) AS DOUBLE) END"
)
_TIME_TEXT = f"regexp_replace(strftime({_UTC_TS}, '%Y-%m-%d %H:%M:%S.%f'), '\\.000000$', '')"

DASHBOARD_TOP_TRANSACTIONS_SQL = f"""
SELECT substring(transaction_id, 1, 8) || '...' AS transaction_id, user_id, city, category,
       {_SHOWN_AMOUNT} AS amount, CAST(quantity AS BIGINT) AS quantity, payment_method,
       {_TIME_TEXT} AS "timestamp"
FROM (SELECT * FROM transactions {_LARGEST_ORDER} LIMIT 10)
"""

RECENT_TRANSACTIONS_SQL = f"""
SELECT user_id, city, category, {_SHOWN_AMOUNT} AS amount, payment_method,
       {_TIME_TEXT} AS "timestamp"
FROM (SELECT * FROM transactions {_LATEST_ORDER} LIMIT 20)
"""

CHART_SERIES_SQL = f"""
WITH cat AS (
  SELECT category AS label, {_REV0} AS exact, COUNT(transaction_id) AS tx
  FROM transactions WHERE category IS NOT NULL GROUP BY category),
city AS (
  SELECT city AS label, {_REV0} AS exact FROM transactions
  WHERE city IS NOT NULL GROUP BY city),
pay AS (
  SELECT payment_method AS label, {_REV0} AS exact, COUNT(transaction_id) AS tx
  FROM transactions WHERE payment_method IS NOT NULL GROUP BY payment_method)
SELECT 'categories' AS chart,
       COALESCE(list(label ORDER BY exact DESC, label), []) AS labels,
       COALESCE(list(CAST(round_even(exact, 2) AS DOUBLE) ORDER BY exact DESC, label), []) AS revenue,
       COALESCE(list(tx ORDER BY exact DESC, label), []) AS transactions
FROM cat
UNION ALL
SELECT 'cities', COALESCE(list(label ORDER BY exact DESC, label), []),
       COALESCE(list(CAST(round_even(exact, 2) AS DOUBLE) ORDER BY exact DESC, label), []),
       CAST(NULL AS BIGINT[])
FROM city
UNION ALL
SELECT 'payments', COALESCE(list(label ORDER BY tx DESC, label), []),
       COALESCE(list(CAST(round_even(exact, 2) AS DOUBLE) ORDER BY tx DESC, label), []),
       COALESCE(list(tx ORDER BY tx DESC, label), [])
FROM pay
"""

_CITY_PAIRS = f"""
  SELECT city, category, {_SUM} AS rev, {_CNT} AS cnt, COUNT(*) AS n
  FROM transactions GROUP BY city, category"""
_CITY_MICRO = "CAST(SUM(rev) * 1000000 AS HUGEINT)"

CITY_TOP_CATEGORY_SQL = f"""
WITH pairs AS ({_CITY_PAIRS}),
totals AS (
  SELECT city, CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS total_revenue,
         CAST(SUM(n) AS BIGINT) AS transaction_count,
         {_mean_half_up(_CITY_MICRO, 'SUM(cnt)')} AS avg_basket
  FROM pairs GROUP BY city),
ranked AS (
  SELECT city, category, ROW_NUMBER() OVER (
    PARTITION BY city ORDER BY category IS NULL, rev DESC NULLS LAST, category) AS rn
  FROM pairs)
SELECT t.city, total_revenue, transaction_count, avg_basket, r.category AS top_category
FROM totals t JOIN ranked r ON t.city IS NOT DISTINCT FROM r.city AND r.rn = 1
"""

HIGH_TICKET_SQL = """
SELECT * FROM transactions WHERE amount > 1000 AND NOT isnan(amount)
"""

SALES_BY_HOUR_SQL = f"""
SELECT {_UTC_HOUR} AS hour, {_ROUND_UP} AS revenue,
       COUNT(*) AS transactions
FROM transactions WHERE "timestamp" IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PEAK_HOURS_SQL = f"""
SELECT {_UTC_HOUR} AS hour, {_ROUND_UP} AS revenue,
       COUNT(*) AS transactions
FROM transactions WHERE "timestamp" IS NOT NULL GROUP BY 1
ORDER BY {_SUM} DESC NULLS LAST, hour LIMIT 1
"""

CITY_SHARE_SQL = f"""
WITH per_city AS (
  SELECT city, {_REV0} AS rev FROM transactions WHERE city IS NOT NULL GROUP BY city)
SELECT city, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN CAST(SUM(rev) OVER () AS DOUBLE) <> 0
            THEN 100.0 * CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER () AS DOUBLE) END AS share_pct
FROM per_city
"""


def _windowed(size: str) -> str:
    seconds = {"1 minute": 60, "1 hour": 3600}[size]
    start = window_start_sql('"timestamp"', seconds)
    return f"""
SELECT {start} AS window_start,
       {start} + INTERVAL '{size}' AS window_end,
       category, {_EXACT} AS total_revenue, {_MEAN} AS avg_transaction,
       COUNT(transaction_id) AS num_transactions
FROM transactions WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, category
"""


WINDOWED_REVENUE_SQL = _windowed("1 minute")
WINDOWED_REVENUE_HOURLY_SQL = _windowed("1 hour")

READ_TRANSACTIONS_SQL = "SELECT * FROM transactions"


def _json_money(c: str) -> str:
    """Money in a JSON record: plain two-place decimal, NaN as null."""
    return f"CASE WHEN NOT isnan({c}) THEN CAST({c} AS DECIMAL(38,2)) END"


def _json_object(pairs: list[tuple[str, str]]) -> str:
    return "CAST(json_object(" + ", ".join(f"'{k}', {v}" for k, v in pairs) + ") AS VARCHAR)"


_STATS_RECORD = _json_object(
    [
        ("total_transactions", "total_transactions"),
        ("total_users", "total_users"),
        ("total_cities", "total_cities"),
        ("total_categories", "total_categories"),
        ("revenue_total", _json_money("revenue_total")),
        ("avg_amount", _json_money("avg_amount")),
        ("total_quantity", "total_quantity"),
    ]
)
_TOP_RECORD = _json_object(
    [
        ("transaction_id", "transaction_id"),
        ("user_id", "user_id"),
        ("city", "city"),
        ("category", "category"),
        ("amount", _json_money("amount")),
        ("quantity", "quantity"),
        ("payment_method", "payment_method"),
        ("timestamp", '"timestamp"'),
    ]
)
_RECENT_RECORD = _json_object(
    [
        ("user_id", "user_id"),
        ("city", "city"),
        ("category", "category"),
        ("amount", _json_money("amount")),
        ("payment_method", "payment_method"),
        ("timestamp", '"timestamp"'),
    ]
)

JSON_RECORDS_SQL = f"""
WITH stats AS ({DASHBOARD_STATS_SQL}),
top_rows AS (
  SELECT *, ROW_NUMBER() OVER ({_LARGEST_ORDER}) AS position FROM transactions
  QUALIFY position <= 10),
top AS (
  SELECT position, substring(transaction_id, 1, 8) || '...' AS transaction_id, user_id, city,
         category, {_SHOWN_AMOUNT} AS amount, CAST(quantity AS BIGINT) AS quantity,
         payment_method, {_TIME_TEXT} AS "timestamp"
  FROM top_rows),
recent_rows AS (
  SELECT *, ROW_NUMBER() OVER ({_LATEST_ORDER}) AS position FROM transactions
  QUALIFY position <= 20),
recent AS (
  SELECT position, user_id, city, category, {_SHOWN_AMOUNT} AS amount, payment_method,
         {_TIME_TEXT} AS "timestamp"
  FROM recent_rows)
SELECT 'stats' AS panel, CAST(1 AS INTEGER) AS position, {_STATS_RECORD} AS record FROM stats
UNION ALL
SELECT 'top_transactions', CAST(position AS INTEGER), {_TOP_RECORD} FROM top
UNION ALL
SELECT 'recent_transactions', CAST(position AS INTEGER), {_RECENT_RECORD} FROM recent
"""


def _numbered_panel(key: str, order: str, pairs: list[tuple[str, str]]) -> str:
    """Rows of one dashboard chart with their position, as JSON records."""
    return f"""
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY {order}) AS INTEGER) AS position,
         {_json_object(pairs)} AS record
  FROM (SELECT {key}, {_REV0} AS exact, COUNT(transaction_id) AS transactions
        FROM transactions WHERE {key} IS NOT NULL GROUP BY {key})"""


_REV_JSON = "CAST(round_even(exact, 2) AS DECIMAL(38,2))"

DASHBOARD_REFRESH_SQL = f"""
WITH stats AS ({DASHBOARD_STATS_SQL}),
top_rows AS (
  SELECT *, ROW_NUMBER() OVER ({_LARGEST_ORDER}) AS position FROM transactions
  QUALIFY position <= 10),
top AS (
  SELECT position, substring(transaction_id, 1, 8) || '...' AS transaction_id, user_id, city,
         category, {_SHOWN_AMOUNT} AS amount, CAST(quantity AS BIGINT) AS quantity,
         payment_method, {_TIME_TEXT} AS "timestamp"
  FROM top_rows)
SELECT 'stats' AS panel, CAST(1 AS INTEGER) AS position, {_STATS_RECORD} AS record FROM stats
UNION ALL
SELECT 'categories', * FROM ({_numbered_panel("category", "exact DESC, category",
    [("category", "category"), ("revenue", _REV_JSON), ("transactions", "transactions")])})
UNION ALL
SELECT 'cities', * FROM ({_numbered_panel("city", "exact DESC, city",
    [("city", "city"), ("revenue", _REV_JSON)])})
UNION ALL
SELECT 'payments', * FROM ({_numbered_panel("payment_method", "transactions DESC, payment_method",
    [("payment_method", "payment_method"), ("transactions", "transactions"), ("revenue", _REV_JSON)])})
UNION ALL
SELECT 'top_transactions', CAST(position AS INTEGER), {_TOP_RECORD} FROM top
"""


def _spellings(column: str) -> str:
    return (
        f"SELECT '{column}' AS \"column\", {column} AS spelling, COUNT(*) AS rows "
        f"FROM transactions WHERE {column} IS NOT NULL GROUP BY {column}"
    )


LABEL_VARIANTS_SQL = f"""
WITH spelled AS ({_spellings('city')} UNION ALL {_spellings('category')}
                 UNION ALL {_spellings('payment_method')}),
keyed AS (SELECT *, lower(nfc_normalize(trim(spelling))) AS k FROM spelled),
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY "column", k) AS spellings,
         first(spelling) OVER (PARTITION BY "column", k ORDER BY rows DESC, spelling
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS canonical
  FROM keyed)
SELECT "column", canonical, spelling, rows, spellings FROM ranked WHERE spellings > 1
"""

CONVERSION_FUNNEL_SQL = """
WITH known AS (
  SELECT CAST(ts AS DATE) AS event_date, user_id, event_type, ts FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL),
steps AS (
  SELECT v.event_date, v.user_id, c.user_id AS clicked, p.user_id AS bought
  FROM (SELECT * FROM known WHERE event_type = 'view') v
  LEFT JOIN (SELECT * FROM known WHERE event_type = 'click') c
    ON c.event_date = v.event_date AND c.user_id = v.user_id AND c.ts > v.ts
  LEFT JOIN (SELECT * FROM known WHERE event_type = 'purchase') p
    ON p.event_date = c.event_date AND p.user_id = c.user_id AND p.ts > c.ts),
counted AS (
  SELECT event_date, COUNT(DISTINCT user_id) AS viewers, COUNT(DISTINCT clicked) AS clickers,
         COUNT(DISTINCT bought) AS buyers
  FROM steps GROUP BY event_date)
SELECT *, clickers / viewers AS click_rate, buyers / viewers AS conversion_rate FROM counted
"""
