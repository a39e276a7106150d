"""Independent SQL statements of what several jobs return, for DuckDB over the raw
tables registered as views under their own names. Tests run them and compare.

Each constant is named for the result it computes.
"""

# Present amounts and their 1.5 IQR fences (linear interpolation).
_FENCES = """
present AS (SELECT * FROM retail_orders WHERE amount IS NOT NULL AND NOT isnan(amount)),
quart AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM present),
fence AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quart),
clean AS (SELECT p.* FROM present p, fence f WHERE p.amount BETWEEN f.lower AND f.upper)
"""

# Trimmed order day text parsed as a real date, as yyyy-MM.
_DAY = """
CASE WHEN regexp_matches(trim(order_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE)
     WHEN regexp_matches(trim(order_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S') AS DATE) END
"""

ORDER_IQR_FENCES_SQL = "WITH " + _FENCES + "SELECT q1, q3, iqr, lower, upper FROM fence"

ORDER_IQR_AUDIT_SQL = "WITH " + _FENCES + """
SELECT (SELECT count(*) FROM retail_orders) AS rows_before,
       (SELECT count(*) FROM retail_orders WHERE amount IS NULL OR isnan(amount)) AS missing,
       (SELECT count(*) FROM present, fence WHERE amount < lower OR amount > upper) AS outliers,
       (SELECT count(*) FROM clean) AS kept
"""

ORDER_IQR_FILTERED_SQL = "WITH " + _FENCES + "SELECT * FROM clean"

CLEAN_GROUP_SUMMARY_SQL = "WITH " + _FENCES + """
SELECT region, category, CAST(sum(amount) AS DOUBLE) AS total, sum(amount) / count(amount) AS mean,
       count(amount) AS count
FROM clean GROUP BY region, category
ORDER BY total DESC NULLS LAST, region ASC NULLS LAST, category ASC NULLS LAST
"""

REGION_CATEGORY_SERIES_SQL = "WITH " + _FENCES + """
SELECT region, category, CAST(sum(amount) AS DOUBLE) AS total, sum(amount) / count(amount) AS mean,
       count(amount) AS count
FROM clean WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region, category
ORDER BY region, category
"""

REGION_CATEGORY_CROSSTAB_SQL = "WITH " + _FENCES + """,
kept AS (SELECT region, category FROM clean WHERE region IS NOT NULL AND category IS NOT NULL),
r AS (SELECT DISTINCT region FROM kept), c AS (SELECT DISTINCT category FROM kept),
o AS (SELECT region, category, count(*) AS n FROM kept GROUP BY ALL)
SELECT r.region, c.category, coalesce(o.n, 0) AS count
FROM r CROSS JOIN c LEFT JOIN o ON o.region = r.region AND o.category = c.category
"""

MONTHLY_TOTALS_SQL = "WITH " + _FENCES + """,
dated AS (SELECT *, strftime(""" + _DAY + """, '%Y-%m') AS month FROM clean)
SELECT month, sum(amount) AS total, count(*) AS rows FROM dated WHERE month IS NOT NULL
GROUP BY month ORDER BY month
"""

MONTHLY_REGION_SUMMARY_SQL = "WITH " + _FENCES + """,
dated AS (SELECT *, strftime(""" + _DAY + """, '%Y-%m') AS month FROM clean)
SELECT month, region, sum(amount) AS total, sum(amount) / count(*) AS mean, count(*) AS count
FROM dated WHERE month IS NOT NULL GROUP BY month, region ORDER BY month, region NULLS LAST
"""

NEGATIVE_ZERO_COUNTS_SQL = """
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity < 0) AS negative,
       count(*) FILTER (WHERE quantity = 0) AS zero FROM retail_orders
UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price < 0), count(*) FILTER (WHERE unit_price = 0)
FROM retail_orders
UNION ALL SELECT 'customer_age', count(*) FILTER (WHERE customer_age < 0), count(*) FILTER (WHERE customer_age = 0)
FROM retail_orders
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount)),
       count(*) FILTER (WHERE amount = 0) FROM retail_orders
"""

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM retail_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_orders)) AS distinct_rows,
       (SELECT count(*) FROM retail_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_orders))
         AS duplicate_rows,
       (SELECT count(*) FROM (SELECT order_id FROM retail_orders GROUP BY order_id HAVING count(*) > 1))
         AS repeated_order_ids
"""

NUMERIC_DESCRIBE_SQL = """
WITH long AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM retail_orders
  UNION ALL SELECT 'unit_price', CAST(unit_price AS DOUBLE) FROM retail_orders
  UNION ALL SELECT 'customer_age', CAST(customer_age AS DOUBLE) FROM retail_orders
  UNION ALL SELECT 'amount', amount FROM retail_orders)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY column_name
"""

TYPED_ORDERS_SQL = """
SELECT order_id, """ + _DAY + """ AS order_day, strftime(""" + _DAY + """, '%Y-%m') AS month,
       region, category, payment_method, customer_gender, quantity, unit_price, customer_age,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, customer_id, loaded_at
FROM retail_orders
"""

MONTH_COMPLETENESS_SQL = """
WITH counted AS (SELECT strftime(""" + _DAY + """, '%Y-%m') AS month, strftime(loaded_at, '%Y-%m') AS load_month, amount
                 FROM retail_orders WHERE amount IS NOT NULL AND NOT isnan(amount)),
part AS (SELECT month, load_month, count(*) AS rows, sum(amount) AS total FROM counted WHERE month IS NOT NULL GROUP BY ALL)
SELECT p.month, p.load_month, p.rows, p.total, CAST(sum(e.rows) AS BIGINT) AS rows_so_far, sum(e.total) AS total_so_far,
       sum(e.rows) / (SELECT sum(rows) FROM part a WHERE a.month = p.month) AS share_so_far
FROM part p JOIN part e ON e.month = p.month AND e.load_month <= p.load_month
GROUP BY p.month, p.load_month, p.rows, p.total
"""

COHORT_RETENTION_SQL = """
WITH visit AS (SELECT DISTINCT customer_id, date_trunc('month', """ + _DAY + """) AS month FROM retail_orders
               WHERE customer_id IS NOT NULL AND """ + _DAY + """ IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS first FROM visit GROUP BY customer_id),
size AS (SELECT first, count(*) AS customers FROM cohort GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_after,
       customers AS cohort_customers, count(*) AS active_customers, count(*) / customers AS share
FROM visit JOIN cohort USING (customer_id) JOIN size USING (first) GROUP BY first, month, customers
"""

PASSWORD_VERDICTS_SQL = """
SELECT account_id,
  CASE WHEN password IS NULL THEN 'missing'
       WHEN length(password) < 8 THEN 'too_short'
       WHEN NOT regexp_matches(password, '[a-z]') THEN 'no_lower'
       WHEN NOT regexp_matches(password, '[A-Z]') THEN 'no_upper'
       WHEN NOT regexp_matches(password, '[0-9]') THEN 'no_digit'
       WHEN NOT regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]') THEN 'no_symbol'
       ELSE 'ok' END AS verdict
FROM user_accounts
"""

PASSWORD_AUDIT_SQL = "SELECT verdict, count(*) AS accounts FROM (" + PASSWORD_VERDICTS_SQL + ") GROUP BY verdict"

ZONE_COUNTRY_LOOKUP_SQL = """
SELECT c.city_id, c.tz, z.country_code, z.country_code IS NOT NULL AS known
FROM cities c LEFT JOIN zone_countries z ON z.tz = c.tz
"""

AMOUNT_HISTOGRAM_SQL = "WITH " + _FENCES + """,
mm AS (SELECT min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 50 AS w FROM clean),
b AS (SELECT LEAST(50, GREATEST(1, CAST(floor((amount - lo) / w) AS INTEGER) + 1)) AS bin FROM clean, mm),
bins AS (SELECT range AS bin FROM range(1, 51))
SELECT bins.bin, lo + (bins.bin - 1) * w AS bin_start, lo + bins.bin * w AS bin_end,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS count
FROM bins, mm ORDER BY bins.bin
"""
