"""DuckDB SQL stating what the exact customer jobs return, over a view ``transactions``."""

from tillflow.plans.bus_sql import one_spelling_sql

# Weekly cohorts (weeks start on Monday, UTC) from distinct (user, week) pairs.
COHORT_RETENTION_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id,
         timezone('UTC', date_trunc('week', timezone('UTC', "timestamp"))) AS period_start
  FROM transactions WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
cohorts AS (
  SELECT *, MIN(period_start) OVER (PARTITION BY user_id) AS cohort_start FROM pairs),
counts AS (
  SELECT cohort_start,
         CAST(date_diff('day', cohort_start, period_start) // 7 AS INTEGER) AS periods_after,
         COUNT(*) AS active_users
  FROM cohorts GROUP BY 1, 2)
SELECT cohort_start, periods_after,
       MAX(CASE WHEN periods_after = 0 THEN active_users END) OVER (PARTITION BY cohort_start)
         AS cohort_users,
       active_users,
       active_users / MAX(CASE WHEN periods_after = 0 THEN active_users END)
         OVER (PARTITION BY cohort_start) AS retention
FROM counts
"""

# The table's last 7 UTC days against the 7 before them; exact money as in the jobs.
_M = "TRY_CAST(amount AS DECIMAL(18,6))"
PERIOD_COMPARISON_SQL = f"""
WITH last_day AS (
  SELECT date_trunc('day', timezone('UTC', MAX("timestamp"))) AS d FROM transactions),
periods AS (
  SELECT 'base' AS period, timezone('UTC', d - INTERVAL 13 DAY) AS start,
         timezone('UTC', d - INTERVAL 6 DAY) AS "end" FROM last_day
  UNION ALL
  SELECT 'other', timezone('UTC', d - INTERVAL 6 DAY), timezone('UTC', d + INTERVAL 1 DAY)
  FROM last_day),
kpis AS (
  SELECT p.period,
         CAST(COUNT(*) AS DOUBLE) AS transactions,
         CAST(SUM({_M}) AS DOUBLE) AS revenue,
         CAST(SUM({_M}) * 1000000 AS DOUBLE) / NULLIF(CAST(COUNT({_M}) * 1000000 AS DOUBLE), 0)
           AS avg_amount,
         CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS active_users,
         CAST(SUM(quantity) AS DOUBLE) AS items_sold
  FROM transactions t JOIN periods p ON t."timestamp" >= p.start AND t."timestamp" < p."end"
  GROUP BY p.period),
long AS (
  UNPIVOT kpis ON transactions, revenue, avg_amount, active_users, items_sold
  INTO NAME metric VALUE value),
wide AS (
  SELECT metric,
         MAX(CASE WHEN period = 'base' THEN value END) AS base_value,
         MAX(CASE WHEN period = 'other' THEN value END) AS other_value
  FROM long GROUP BY metric)
SELECT metric, base_value, other_value,
       CASE WHEN base_value <> 0 THEN 100.0 * (other_value - base_value) / base_value END
         AS change_pct
FROM wide
"""

# 28-day least-squares trend per category, 7 days ahead; days without sales are
# zeros, so n = 28, sum of x = 378 and n * sum of x^2 - (sum of x)^2 = 51156.
REVENUE_FORECAST_SQL = f"""
WITH daily AS (
  SELECT category, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         COALESCE(SUM({_M}), 0) AS revenue
  FROM transactions WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
last_day AS (SELECT MAX(day) AS last_day FROM daily),
recent AS (
  SELECT d.category, CAST(d.day - l.last_day AS INTEGER) + 27 AS x, d.revenue AS y, l.last_day
  FROM daily d CROSS JOIN last_day l
  WHERE CAST(d.day - l.last_day AS INTEGER) + 27 >= 0),
fit AS (
  SELECT category, CAST(SUM(y) AS DOUBLE) AS sy,
         CAST(SUM(CAST(x AS DECIMAL(10,0)) * y) AS DOUBLE) AS sxy, MAX(last_day) AS last_day
  FROM recent GROUP BY category),
coef AS (
  SELECT category, last_day,
         (CAST(28 AS DOUBLE) * sxy - CAST(378 AS DOUBLE) * sy) / CAST(51156 AS DOUBLE) AS slope, sy
  FROM fit)
SELECT category, CAST(last_day + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       (sy - slope * CAST(378 AS DOUBLE)) / CAST(28 AS DOUBLE) + slope * CAST(27 + h AS DOUBLE)
         AS forecast_revenue,
       slope
FROM coef CROSS JOIN range(1, 8) AS t(h)
"""

# Scores are sums of doubles, so they match to about 14 digits.
CATEGORY_RECOMMENDATIONS_SQL = f"""
WITH kept AS (
  SELECT DISTINCT user_id, category FROM transactions
  WHERE user_id IS NOT NULL AND trim(category, E' \\t\\n\\r') != ''),
counted AS (
  SELECT category FROM transactions
  WHERE user_id IS NOT NULL AND trim(category, E' \\t\\n\\r') != ''),
spelled AS ({one_spelling_sql('counted', 'category')}),
bought AS (SELECT DISTINCT user_id, label FROM kept JOIN spelled ON spelling = category),
buyers AS (SELECT label, COUNT(*) AS n FROM bought GROUP BY 1),
alike AS (
  SELECT a.label AS one, b.label AS other, COUNT(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.label != b.label
  JOIN buyers x ON x.label = a.label JOIN buyers y ON y.label = b.label GROUP BY 1, 2),
missing AS (
  SELECT u.user_id, c.label FROM (SELECT DISTINCT user_id FROM bought) u, buyers c
  WHERE NOT EXISTS (FROM bought b WHERE b.user_id = u.user_id AND b.label = c.label))
SELECT m.user_id, m.label AS category, COALESCE(SUM(similarity), 0) AS score
FROM missing m JOIN bought b ON b.user_id = m.user_id
LEFT JOIN alike ON one = b.label AND other = m.label
GROUP BY 1, 2
"""
