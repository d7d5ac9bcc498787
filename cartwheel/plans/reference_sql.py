"""Reference SQL (DuckDB dialect) stating what each job returns.

The statements run over views named after the input tables (``shop_events``,
``bronze_arrivals``). They are written for clarity, not speed: count-distinct
instead of staged aggregates, row_number instead of struct max, brute-force
range joins instead of running sums. Tests compare each job's output with its
statement at small scale.
"""

from __future__ import annotations

# Raw event times must match this form exactly before parsing.
_TIME_FORM = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC'"

BOT_USERS_SQL = """
SELECT user_id, count(event_time) AS events, count(DISTINCT user_session) AS sessions,
       count(event_time)::DOUBLE / count(DISTINCT user_session) AS events_per_session
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT user_session) > 0 AND count(event_time)::DOUBLE / count(DISTINCT user_session) > 100
"""

SPAM_SESSIONS_SQL = """
SELECT user_session, count(*) FILTER (WHERE event_type = 'cart') AS carts
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
HAVING count(*) FILTER (WHERE event_type = 'cart') > 50
   AND count(*) FILTER (WHERE event_type = 'view') = 0
   AND count(*) FILTER (WHERE event_type = 'purchase') = 0
"""

_KEPT_SELECT = """SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events r
WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.user_id = r.user_id)
  AND NOT EXISTS (SELECT 1 FROM spam s WHERE s.user_session = r.user_session)"""

ABUSE_FILTERED_SQL = "WITH bots AS (" + BOT_USERS_SQL + "), spam AS (" + SPAM_SESSIONS_SQL + ")\n" + _KEPT_SELECT

# Typed and imputed columns of a raw row (alias r), shared by several statements.
_TYPED = (
    "CASE WHEN regexp_full_match(r.event_time, " + _TIME_FORM + ") "
    "THEN try_strptime(r.event_time, '%Y-%m-%d %H:%M:%S UTC') END AS t_event_time,\n"
    "  try_cast(trim(r.price, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(18,2)) AS t_price,\n"
    "  coalesce(lower(nullif(r.brand, '')), 'unbranded') AS t_brand,\n"
    "  coalesce(nullif(r.category_code, ''), 'accessories.other') AS t_cc"
)

# The clean (silver) rows as a CTE named ``clean`` (with helpers bots, spam, kept, typed, valid).
CLEAN_CTE = (
    "bots AS (" + BOT_USERS_SQL + "),\nspam AS (" + SPAM_SESSIONS_SQL + "),\n"
    "kept AS (" + _KEPT_SELECT + "),\n"
    "typed AS (SELECT r.*, " + _TYPED + " FROM kept r),\n"
    """valid AS (
  SELECT * FROM typed
  WHERE t_event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND t_price > 0),
clean AS (
  SELECT event_time, event_type, product_id, category_id, main_category, sub_category, brand, price, user_id, user_session
  FROM (
    SELECT t_event_time AS event_time, event_type, product_id, category_id,
           split_part(t_cc, '.', 1) AS main_category,
           CASE WHEN strpos(t_cc, '.') > 0 THEN split_part(t_cc, '.', 2) END AS sub_category,
           t_brand AS brand, t_price AS price, user_id, user_session,
           row_number() OVER (
             PARTITION BY t_event_time, event_type, product_id, category_id, t_brand, t_price, user_id, user_session
             ORDER BY split_part(t_cc, '.', 1) NULLS FIRST,
                      CASE WHEN strpos(t_cc, '.') > 0 THEN split_part(t_cc, '.', 2) END NULLS FIRST) AS rn
    FROM valid)
  WHERE rn = 1)"""
)


def _with_clean(*ctes: str) -> str:
    extra = "".join(",\n" + c for c in ctes)
    return "WITH " + CLEAN_CTE + extra + "\n"


CLEAN_EVENTS_SQL = _with_clean() + "SELECT * FROM clean"

QUARANTINE_SQL = (
    "WITH bots AS (" + BOT_USERS_SQL + "), spam AS (" + SPAM_SESSIONS_SQL + ")\n"
    "SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, reason FROM (\n"
    "SELECT r.*, CASE\n"
    "  WHEN EXISTS (SELECT 1 FROM bots b WHERE b.user_id = r.user_id) THEN 'bot_user'\n"
    "  WHEN EXISTS (SELECT 1 FROM spam s WHERE s.user_session = r.user_session) THEN 'spam_session'\n"
    "  WHEN NOT coalesce(regexp_full_match(r.event_time, " + _TIME_FORM + "), false)\n"
    "       OR try_strptime(r.event_time, '%Y-%m-%d %H:%M:%S UTC') IS NULL THEN 'bad_time'\n"
    "  WHEN coalesce(try_cast(trim(r.price, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(18,2)), 0) <= 0 THEN 'bad_price'\n"
    "  WHEN r.user_id IS NULL THEN 'missing_user'\n"
    "  WHEN r.product_id IS NULL THEN 'missing_product' END AS reason\n"
    "FROM shop_events r) WHERE reason IS NOT NULL"
)

DIM_PRODUCT_SQL = _with_clean() + """SELECT product_id, main_category, sub_category, brand FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, brand DESC NULLS LAST,
         main_category DESC NULLS LAST, sub_category DESC NULLS LAST) AS rn FROM clean) WHERE rn = 1"""

DIM_USER_SQL = _with_clean() + """SELECT user_id, min(CASE WHEN event_type = 'purchase' THEN CAST(event_time AS DATE) END) AS first_purchase_date
FROM clean GROUP BY user_id"""

DIM_DATE_SQL = _with_clean() + """SELECT d AS date_key, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
  quarter(d)::INT AS quarter, (dayofweek(d) + 1)::INT AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(event_time AS DATE) AS d FROM clean)"""

_DAILY = """daily AS (
  SELECT CAST(event_time AS DATE) AS date_key, brand, main_category,
         sum(price) AS total_gmv, count(DISTINCT user_session) AS total_orders
  FROM clean WHERE event_type = 'purchase' GROUP BY ALL)"""

FACT_DAILY_SQL = _with_clean(_DAILY) + "SELECT * FROM daily"

_FUNNEL = """funnel AS (
  SELECT CAST(event_time AS DATE) AS date_key, product_id, user_id,
         count(*) FILTER (WHERE event_type = 'view') AS total_views,
         count(*) FILTER (WHERE event_type = 'cart') AS total_add_to_carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases
  FROM clean GROUP BY ALL)"""

FACT_FUNNEL_SQL = _with_clean(_FUNNEL) + "SELECT * FROM funnel"

SEGMENT_SQL = """CASE WHEN recency <= 30 AND frequency >= 3 AND monetary > 50 THEN 'VIP'
            WHEN recency <= 30 AND frequency = 1 THEN 'Newbie'
            WHEN recency > 60 THEN 'Churning' ELSE 'Regular' END"""

_RFM = (
    """rfm AS (
  SELECT user_id, recency, frequency, monetary, calc_date, """
    + SEGMENT_SQL
    + """ AS Customer_Segment
  FROM (
    SELECT user_id, date_diff('day', max(CAST(event_time AS DATE)), (SELECT max(CAST(event_time AS DATE)) FROM clean))::INT AS recency,
           count(DISTINCT user_session) AS frequency, sum(price) AS monetary,
           (SELECT max(CAST(event_time AS DATE)) FROM clean) AS calc_date
    FROM clean WHERE event_type = 'purchase' GROUP BY user_id))"""
)

FACT_RFM_SQL = _with_clean(_RFM) + "SELECT * FROM rfm"

GOLD_COUNTS_SQL = _with_clean(_DAILY, _FUNNEL, _RFM) + """
SELECT 'dim_product' AS table_name, count(DISTINCT product_id) AS row_count FROM clean
UNION ALL SELECT 'dim_user', count(DISTINCT user_id) FROM clean
UNION ALL SELECT 'dim_date', count(DISTINCT CAST(event_time AS DATE)) FROM clean
UNION ALL SELECT 'fact_daily_performance', count(*) FROM daily
UNION ALL SELECT 'fact_user_funnel', count(*) FROM funnel
UNION ALL SELECT 'fact_rfm_segmentation', count(*) FROM rfm"""

INVARIANTS_SQL = _with_clean(_DAILY, _FUNNEL, _RFM) + """
SELECT check_name, l::DECIMAL(38,2) AS left_value, r::DECIMAL(38,2) AS right_value, l = r AS passed FROM (
  SELECT 'gmv_equals_monetary' AS check_name, coalesce((SELECT sum(total_gmv) FROM daily), 0) AS l,
         coalesce((SELECT sum(monetary) FROM rfm), 0) AS r
  UNION ALL SELECT 'funnel_purchases', (SELECT sum(total_purchases) FROM funnel),
         (SELECT count(*) FROM clean WHERE event_type = 'purchase')
  UNION ALL SELECT 'rfm_users_are_buyers', (SELECT count(*) FROM rfm),
         (SELECT count(DISTINCT user_id) FROM clean WHERE event_type = 'purchase')
  UNION ALL SELECT 'dim_product_keys', (SELECT count(DISTINCT product_id) FROM clean), (SELECT count(DISTINCT product_id) FROM clean)
  UNION ALL SELECT 'dim_user_keys', (SELECT count(DISTINCT user_id) FROM clean), (SELECT count(DISTINCT user_id) FROM clean))"""

RECONCILIATION_SQL = _with_clean() + (
    """SELECT coalesce(b.month_year, s.month_year) AS month_year, b.n AS bronze_total_rows, s.n AS silver_total_rows,
       b.n - s.n AS rows_filtered_out
FROM (SELECT strftime(CASE WHEN regexp_full_match(event_time, """
    + _TIME_FORM
    + """) THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END, '%Y-%m') AS month_year, count(*) AS n
      FROM shop_events GROUP BY 1) b
FULL OUTER JOIN (SELECT strftime(event_time, '%Y-%m') AS month_year, count(*) AS n FROM clean GROUP BY 1) s
  ON b.month_year IS NOT DISTINCT FROM s.month_year
ORDER BY month_year NULLS FIRST"""
)

AOV_SQL = _with_clean(_DAILY) + """SELECT brand, sum(total_gmv) AS total_gmv, sum(total_orders) AS total_orders,
  CASE WHEN sum(total_orders) = 0 THEN NULL ELSE sum(total_gmv)::DOUBLE / sum(total_orders) END AS aov
FROM daily GROUP BY brand"""

DRILLDOWN_SQL = _with_clean(_DAILY) + """SELECT main_category, brand, month_year,
  (grouping(main_category) + grouping(brand) + grouping(month_year))::INT AS level,
  sum(total_gmv) AS gmv, sum(total_orders) AS orders,
  CASE WHEN sum(total_orders) = 0 THEN NULL ELSE sum(total_gmv)::DOUBLE / sum(total_orders) END AS aov
FROM (SELECT *, strftime(date_key, '%Y-%m') AS month_year FROM daily)
GROUP BY ROLLUP (main_category, brand, month_year)"""

STAR_SLICE_SQL = _with_clean(_DAILY) + """SELECT main_category, sum(total_gmv) AS gmv, sum(total_orders) AS orders
FROM daily WHERE dayofweek(date_key) IN (0, 6) GROUP BY main_category"""

FUNNEL_CONVERSION_SQL = _with_clean(_FUNNEL) + """SELECT v AS total_views, c AS total_carts, p AS total_purchases, o AS total_orders,
  CASE WHEN v = 0 THEN NULL ELSE c::DOUBLE / v END AS cart_rate,
  CASE WHEN c = 0 THEN NULL ELSE o::DOUBLE / c END AS order_rate
FROM (SELECT coalesce(sum(total_views), 0) AS v, coalesce(sum(total_add_to_carts), 0) AS c,
             coalesce(sum(total_purchases), 0) AS p,
             (SELECT count(DISTINCT user_session) FROM clean WHERE event_type = 'purchase') AS o FROM funnel)"""

SEGMENT_CONVERSION_SQL = _with_clean(_FUNNEL, _RFM) + """,
labelled AS (
  SELECT f.*, coalesce(r.Customer_Segment, 'No purchase') AS segment FROM funnel f LEFT JOIN rfm r USING (user_id)),
seg AS (
  SELECT segment, count(DISTINCT user_id) AS users, sum(total_views) AS views, sum(total_add_to_carts) AS carts,
         sum(total_purchases) AS purchases FROM labelled GROUP BY segment
  UNION ALL
  SELECT 'All', count(DISTINCT user_id), sum(total_views), sum(total_add_to_carts), sum(total_purchases) FROM labelled),
rates AS (
  SELECT *, CASE WHEN carts = 0 THEN NULL ELSE purchases::DOUBLE / carts END AS purchase_to_cart,
            CASE WHEN views = 0 THEN NULL ELSE purchases::DOUBLE / views END AS purchase_to_view FROM seg)
SELECT segment, users, views, carts, purchases, purchase_to_cart, purchase_to_view,
  purchase_to_cart / nullif((SELECT purchase_to_cart FROM rates WHERE segment = 'All'), 0) AS lift
FROM rates"""

DAILY_ACTIVE_USERS_SQL = _with_clean() + """SELECT CAST(event_time AS DATE) AS date_key, count(DISTINCT user_id) AS active_users,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
  count(DISTINCT user_session) AS sessions
FROM clean GROUP BY 1"""

PRODUCT_CONVERSION_SQL = _with_clean() + """SELECT product_id,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
  coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS gmv,
  CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE event_type = 'purchase'))::DOUBLE / count(*) FILTER (WHERE event_type = 'view') END
    AS view_to_purchase
FROM clean GROUP BY product_id"""

CART_ABANDONMENT_SQL = _with_clean() + """SELECT CAST(start AS DATE) AS date_key, count(*) AS cart_sessions,
  count(*) FILTER (WHERE purchases = 0) AS abandoned_sessions,
  coalesce(sum(cart_value) FILTER (WHERE purchases = 0), 0) AS abandoned_value,
  (count(*) FILTER (WHERE purchases = 0))::DOUBLE / count(*) AS abandonment_rate
FROM (SELECT user_session, min(event_time) AS start,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             sum(price) FILTER (WHERE event_type = 'cart') AS cart_value
      FROM clean WHERE user_session IS NOT NULL GROUP BY user_session)
WHERE carts > 0 GROUP BY 1"""

SESSION_SUMMARY_SQL = _with_clean() + """SELECT user_session, min(user_id) AS user_id, count(DISTINCT user_id) AS n_users,
  min(event_time) AS first_event, max(event_time) AS last_event,
  date_diff('second', min(event_time), max(event_time)) AS duration_seconds, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM clean WHERE user_session IS NOT NULL GROUP BY user_session"""

ORDER_HISTOGRAM_SQL = _with_clean() + """, o AS (
  SELECT user_session, sum(price) AS value FROM clean
  WHERE event_type = 'purchase' AND user_session IS NOT NULL GROUP BY user_session),
b AS (SELECT (floor(value / 5) * 5)::DECIMAL(28,2) AS bucket_floor, count(*) AS orders, sum(value) AS order_value_sum
      FROM o GROUP BY 1)
SELECT bucket_floor, orders, order_value_sum, orders::DOUBLE / (SELECT count(*) FROM o) AS share,
  (SELECT count(*) FROM o WHERE (floor(value / 5) * 5) <= b.bucket_floor)::DOUBLE / (SELECT count(*) FROM o) AS cumulative_share
FROM b"""

HOURLY_PROFILE_SQL = _with_clean() + """SELECT (dayofweek(event_time) + 1)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day, event_type,
  count(*) AS events, count(DISTINCT user_id) AS users FROM clean GROUP BY ALL"""

RUNNING_GMV_SQL = _with_clean() + """, d AS (
  SELECT CAST(event_time AS DATE) AS date_key, sum(price) AS day_gmv FROM clean WHERE event_type = 'purchase' GROUP BY 1)
SELECT a.date_key, a.day_gmv,
  (SELECT sum(b.day_gmv) FROM d b WHERE date_trunc('month', b.date_key) = date_trunc('month', a.date_key)
     AND b.date_key <= a.date_key) AS month_to_date_gmv,
  (SELECT sum(b.day_gmv) FROM d b WHERE b.date_key BETWEEN a.date_key - 6 AND a.date_key) AS trailing_7d_gmv
FROM d a"""

BRAND_RANK_SQL = _with_clean() + """, g AS (
  SELECT main_category, brand, sum(price) AS gmv, count(DISTINCT user_session) AS orders
  FROM clean WHERE event_type = 'purchase' GROUP BY ALL)
SELECT main_category, brand, gmv, orders,
  (1 + (SELECT count(*) FROM g h WHERE h.main_category = g.main_category AND h.gmv > g.gmv))::INT AS brand_rank,
  gmv::DOUBLE / (SELECT sum(h.gmv) FROM g h WHERE h.main_category = g.main_category) AS gmv_share
FROM g"""

CATEGORY_TREE_SQL = _with_clean() + """SELECT main_category, sub_category, count(DISTINCT product_id) AS products, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS gmv
FROM clean GROUP BY ALL"""

ORDER_INTERVALS_SQL = _with_clean() + """, o AS (
  SELECT user_id, user_session, min(event_time) AS t FROM clean
  WHERE event_type = 'purchase' AND user_session IS NOT NULL GROUP BY ALL),
g AS (SELECT user_id, t, date_diff('microsecond', lag(t) OVER (PARTITION BY user_id ORDER BY t), t) / 86400000000.0 AS gap FROM o)
SELECT user_id, count(*) AS orders, avg(gap) AS avg_gap_days, min(gap) AS min_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY user_id HAVING count(*) >= 2"""

PRICE_HISTORY_SQL = _with_clean() + """, s AS (
  SELECT product_id, event_time, price,
    CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS starts
  FROM clean WINDOW w AS (PARTITION BY product_id ORDER BY event_time, price)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY event_time, price, starts DESC
        ROWS UNBOUNDED PRECEDING) AS stretch FROM s),
g AS (SELECT product_id, stretch, min(event_time) AS valid_from, any_value(price) AS price, count(*) AS events
      FROM n GROUP BY product_id, stretch)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY stretch) AS valid_to, price, events
FROM g"""

PRODUCT_HISTORY_SQL = _with_clean() + """, s AS (
  SELECT product_id, event_time, brand, main_category, sub_category,
    row_number() OVER w AS rn,
    CASE WHEN lag(event_time) OVER w IS NULL
           OR lag(brand) OVER w IS DISTINCT FROM brand
           OR lag(main_category) OVER w IS DISTINCT FROM main_category
           OR lag(sub_category) OVER w IS DISTINCT FROM sub_category THEN 1 ELSE 0 END AS starts
  FROM clean
  WINDOW w AS (PARTITION BY product_id ORDER BY event_time, brand NULLS FIRST, main_category NULLS FIRST,
               sub_category NULLS FIRST)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS version FROM s),
g AS (SELECT product_id, version, min(event_time) AS valid_from, any_value(brand) AS brand,
             any_value(main_category) AS main_category, any_value(sub_category) AS sub_category
      FROM n GROUP BY product_id, version)
SELECT product_id, brand, main_category, sub_category, valid_from,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) IS NULL AS is_current
FROM g"""

_SNAPSHOTS = (
    """months AS (
  SELECT last_day(m) AS as_of FROM (
    SELECT unnest(generate_series(date_trunc('month', min(event_time)), date_trunc('month', max(event_time)),
                                  INTERVAL 1 MONTH)) AS m FROM clean)),
snap AS (
  SELECT as_of, user_id, recency, frequency, monetary, """
    + SEGMENT_SQL
    + """ AS segment FROM (
    SELECT m.as_of, c.user_id, date_diff('day', max(CAST(c.event_time AS DATE)), m.as_of)::INT AS recency,
           count(DISTINCT c.user_session) AS frequency, sum(c.price) AS monetary
    FROM months m JOIN clean c ON c.event_type = 'purchase' AND CAST(c.event_time AS DATE) <= m.as_of
    GROUP BY m.as_of, c.user_id))"""
)

RFM_SNAPSHOTS_SQL = _with_clean(_SNAPSHOTS) + "SELECT * FROM snap"

SEGMENT_MIGRATION_SQL = _with_clean(_SNAPSHOTS) + """, pairs AS (
  SELECT as_of AS from_as_of, lead(as_of) OVER (ORDER BY as_of) AS to_as_of FROM months),
moves AS (
  SELECT p.from_as_of, p.to_as_of, coalesce(a.segment, 'No purchase') AS from_segment,
         coalesce(b.segment, 'No purchase') AS to_segment
  FROM pairs p
  JOIN (SELECT DISTINCT user_id FROM snap) u ON true
  LEFT JOIN snap a ON a.as_of = p.from_as_of AND a.user_id = u.user_id
  LEFT JOIN snap b ON b.as_of = p.to_as_of AND b.user_id = u.user_id
  WHERE p.to_as_of IS NOT NULL AND (a.user_id IS NOT NULL OR b.user_id IS NOT NULL))
SELECT from_as_of, to_as_of, from_segment, to_segment, count(*) AS users FROM moves GROUP BY ALL"""

_RAW_MONTH = (
    "strftime(CASE WHEN regexp_full_match(event_time, " + _TIME_FORM + ") "
    "THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END, '%Y-%m')"
)

_QUALITY_PARTS = {
    "event_time": "NOT coalesce(regexp_full_match(v, " + _TIME_FORM + "), false) OR try_strptime(v, '%Y-%m-%d %H:%M:%S UTC') IS NULL",
    "event_type": "v NOT IN ('view', 'cart', 'purchase', 'remove_from_cart')",
    "product_id": "NOT regexp_full_match(v, '[0-9]+')",
    "category_id": "NOT regexp_full_match(v, '[0-9]+')",
    "category_code": "false",
    "brand": "false",
    "price": "coalesce(try_cast(trim(v, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(18,2)), 0) <= 0",
    "user_id": "NOT regexp_full_match(v, '[0-9]+')",
    "user_session": "length(v) <> 36",
}

QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    "SELECT month_year, '" + col + "' AS column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,\n"
    "  count(*) FILTER (WHERE v = '') AS empties,\n"
    "  count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND (" + rule + ")) AS invalid,\n"
    "  count(DISTINCT v) AS distinct_values\n"
    "FROM (SELECT " + _RAW_MONTH + " AS month_year, " + col + " AS v FROM shop_events) GROUP BY month_year"
    for col, rule in _QUALITY_PARTS.items()
)

BRAND_ALIAS_SQL = """SELECT brand AS raw_brand, coalesce(lower(nullif(brand, '')), 'unbranded') AS clean_brand, count(*) AS raw_rows
FROM shop_events GROUP BY brand"""

REDELIVERY_SQL = _with_clean() + """SELECT strftime(t_event_time, '%Y-%m') AS month_year, count(*) AS valid_rows,
  count(DISTINCT (t_event_time, event_type, product_id, category_id, t_brand, t_price, user_id, user_session)) AS clean_rows,
  count(*) - count(DISTINCT (t_event_time, event_type, product_id, category_id, t_brand, t_price, user_id, user_session)) AS duplicate_rows,
  count(*) - count(DISTINCT (event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session)) AS exact_copies,
  count(DISTINCT (event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session))
    - count(DISTINCT (t_event_time, event_type, product_id, category_id, t_brand, t_price, user_id, user_session)) AS near_copies
FROM valid GROUP BY 1"""

LATE_ARRIVALS_SQL = (
    """WITH loads AS (
  SELECT 0 AS run_no, event_time FROM shop_events UNION ALL SELECT run_no, event_time FROM bronze_arrivals),
t AS (SELECT run_no, CASE WHEN regexp_full_match(event_time, """
    + _TIME_FORM
    + """) THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts FROM loads),
w AS (SELECT r.run_no, (SELECT max(ts) FROM t WHERE t.run_no < r.run_no) AS watermark
      FROM (SELECT DISTINCT run_no FROM t WHERE run_no >= 1) r)
SELECT t.run_no::INT AS run_no, count(*) AS rows, count(*) FILTER (WHERE ts < watermark) AS late_rows,
  max(date_diff('microsecond', ts, watermark) / 3600000000.0) FILTER (WHERE ts < watermark) AS max_lateness_hours
FROM t JOIN w USING (run_no) GROUP BY t.run_no"""
)

TOP_PRODUCTS_SQL = _with_clean() + """, g AS (
  SELECT main_category, product_id, sum(price) AS gmv, count(*) AS purchases
  FROM clean WHERE event_type = 'purchase' GROUP BY ALL)
SELECT * FROM (
  SELECT *, (1 + (SELECT count(*) FROM g h WHERE h.main_category = g.main_category AND h.gmv > g.gmv))::INT AS product_rank
  FROM g) WHERE product_rank <= 10"""

COHORTS_SQL = _with_clean() + """, f AS (
  SELECT user_id, date_trunc('month', min(CAST(event_time AS DATE))) AS cohort
  FROM clean WHERE event_type = 'purchase' GROUP BY user_id),
m AS (
  SELECT DISTINCT user_id, date_trunc('month', CAST(event_time AS DATE)) AS m FROM clean WHERE event_type = 'purchase'),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, date_diff('month', f.cohort, m.m)::INT AS month_offset,
  count(*) AS buyers, any_value(s.cohort_size) AS cohort_size, count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM m JOIN f USING (user_id) JOIN s USING (cohort) GROUP BY f.cohort, m.m"""


# Query name -> statement.
REFERENCE_SQL = {
    "bot_user_list": BOT_USERS_SQL,
    "spam_session_list": SPAM_SESSIONS_SQL,
    "abuse_filtered_events": ABUSE_FILTERED_SQL,
    "silver_rebuild": CLEAN_EVENTS_SQL,
    "silver_quarantine": QUARANTINE_SQL,
    "gold_invariant_check": INVARIANTS_SQL,
    "bronze_silver_reconciliation": RECONCILIATION_SQL,
    "average_order_value": AOV_SQL,
    "sales_drilldown": DRILLDOWN_SQL,
    "star_slice": STAR_SLICE_SQL,
    "funnel_conversion": FUNNEL_CONVERSION_SQL,
    "segment_conversion": SEGMENT_CONVERSION_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "product_conversion_rates": PRODUCT_CONVERSION_SQL,
    "cart_abandonment_daily": CART_ABANDONMENT_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "order_value_histogram": ORDER_HISTOGRAM_SQL,
    "hourly_traffic_profile": HOURLY_PROFILE_SQL,
    "daily_gmv_running_total": RUNNING_GMV_SQL,
    "brand_rank_by_category": BRAND_RANK_SQL,
    "category_tree": CATEGORY_TREE_SQL,
    "order_interval_stats": ORDER_INTERVALS_SQL,
    "product_price_history": PRICE_HISTORY_SQL,
    "dim_product_history": PRODUCT_HISTORY_SQL,
    "rfm_monthly_snapshots": RFM_SNAPSHOTS_SQL,
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "bronze_quality_profile": QUALITY_PROFILE_SQL,
    "brand_alias_map": BRAND_ALIAS_SQL,
    "redelivery_duplicate_report": REDELIVERY_SQL,
    "late_arrival_report": LATE_ARRIVALS_SQL,
    "top_products_by_gmv": TOP_PRODUCTS_SQL,
    "user_purchase_cohorts": COHORTS_SQL,
}


# Load runs: run 0 is the raw table, run r the arrivals of run r.
LOADS_CTE = """loads AS (
  SELECT 0 AS run_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM shop_events
  UNION ALL
  SELECT run_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM bronze_arrivals),
runs AS (SELECT DISTINCT run_no AS r FROM loads)"""

# Lists as of each run, counted over every raw row loaded up to that run.
_LISTS_BY_RUN = """bots_r AS (
  SELECT runs.r, l.user_id FROM runs JOIN loads l ON l.run_no <= runs.r
  WHERE l.user_id IS NOT NULL GROUP BY runs.r, l.user_id
  HAVING count(DISTINCT l.user_session) > 0 AND count(l.event_time)::DOUBLE / count(DISTINCT l.user_session) > 100),
spam_r AS (
  SELECT runs.r, l.user_session FROM runs JOIN loads l ON l.run_no <= runs.r
  WHERE l.user_session IS NOT NULL GROUP BY runs.r, l.user_session
  HAVING count(*) FILTER (WHERE l.event_type = 'cart') > 50 AND count(*) FILTER (WHERE l.event_type = 'view') = 0
     AND count(*) FILTER (WHERE l.event_type = 'purchase') = 0)"""

# Clean rows written by the run-by-run refresh: a key is written by the first run in which
# one of its rows passes that run's lists and the validity rules.
INCREMENTAL_CLEAN_CTE = (
    "WITH "
    + LOADS_CTE
    + ",\n"
    + _LISTS_BY_RUN
    + """,
passing AS (
  SELECT r.run_no, """
    + _TYPED
    + """, r.event_type, r.product_id, r.category_id, r.user_id, r.user_session
  FROM loads r
  WHERE NOT EXISTS (SELECT 1 FROM bots_r b WHERE b.r = r.run_no AND b.user_id = r.user_id)
    AND NOT EXISTS (SELECT 1 FROM spam_r s WHERE s.r = r.run_no AND s.user_session = r.user_session)),
valid_runs AS (
  SELECT * FROM passing
  WHERE t_event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND t_price > 0),
clean_runs AS (
  SELECT t_event_time AS event_time, event_type, product_id, category_id,
         split_part(t_cc, '.', 1) AS main_category,
         CASE WHEN strpos(t_cc, '.') > 0 THEN split_part(t_cc, '.', 2) END AS sub_category,
         t_brand AS brand, t_price AS price, user_id, user_session, run_no::INT AS first_run
  FROM (SELECT *, row_number() OVER (
          PARTITION BY t_event_time, event_type, product_id, category_id, t_brand, t_price, user_id, user_session
          ORDER BY run_no, split_part(t_cc, '.', 1) NULLS FIRST,
                   CASE WHEN strpos(t_cc, '.') > 0 THEN split_part(t_cc, '.', 2) END NULLS FIRST) AS rn
        FROM valid_runs)
  WHERE rn = 1)
"""
)

INCREMENTAL_CLEAN_SQL = INCREMENTAL_CLEAN_CTE + "SELECT * FROM clean_runs"

# Run by run with a 72-hour watermark: the incremental output minus rows older than the latest
# valid event time of earlier runs minus 72 hours.
WATERMARKED_CLEAN_SQL = (
    INCREMENTAL_CLEAN_CTE.rstrip()
    + """,
typed_loads AS (SELECT r.run_no, """
    + _TYPED
    + """, r.user_id, r.product_id FROM loads r),
watermarks AS (
  SELECT runs.r, (SELECT max(t_event_time) FROM typed_loads v
                  WHERE v.run_no < runs.r AND v.t_event_time IS NOT NULL AND v.user_id IS NOT NULL
                    AND v.product_id IS NOT NULL AND v.t_price > 0) - INTERVAL 72 HOUR AS watermark
  FROM runs)
SELECT c.* FROM clean_runs c JOIN watermarks w ON w.r = c.first_run
WHERE w.watermark IS NULL OR c.event_time >= w.watermark"""
)

LIVE_DAILY_GMV_SQL = INCREMENTAL_CLEAN_CTE + """SELECT CAST(event_time AS DATE) AS date_key, brand, main_category,
  sum(price) AS gmv, count(*) AS purchase_rows
FROM clean_runs WHERE event_type = 'purchase' GROUP BY ALL"""

DIM_USER_UPSERT_SQL = INCREMENTAL_CLEAN_CTE + """SELECT user_id,
  min(CASE WHEN event_type = 'purchase' THEN CAST(event_time AS DATE) END) AS first_purchase_date
FROM clean_runs GROUP BY user_id"""

FACT_DAILY_MERGE_SQL = INCREMENTAL_CLEAN_CTE + """SELECT CAST(event_time AS DATE) AS date_key, brand, main_category,
  sum(price) AS total_gmv, count(DISTINCT user_session) AS total_orders
FROM clean_runs WHERE event_type = 'purchase' GROUP BY ALL"""

BOT_WATCH_SQL = (
    "WITH "
    + LOADS_CTE
    + ",\n"
    + _LISTS_BY_RUN
    + """
SELECT 'bot' AS kind, user_id AS key_value, min(r)::INT AS first_run FROM bots_r GROUP BY user_id
UNION ALL
SELECT 'spam', user_session, min(r)::INT FROM spam_r GROUP BY user_session"""
)

HOURLY_COUNTS_SQL = _with_clean() + """SELECT date_trunc('hour', event_time) AS window_start,
  date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, event_type,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM clean GROUP BY ALL"""

# Streamed dedup keeps the first category pair it meets, so the clean rows of the
# streaming refreshes are compared without their categories (see ``WITHOUT_CATEGORIES``).
WITHOUT_CATEGORIES = {
}

REFERENCE_SQL.update(
    {
    }
)


ENCODE_SQL = """SELECT encode(user_id) AS msg_key,
  encode(json_object('event_time', event_time, 'event_type', event_type, 'product_id', product_id,
    'category_id', category_id, 'category_code', category_code, 'brand', brand, 'price', price,
    'user_id', user_id, 'user_session', user_session)::VARCHAR) AS msg_value
FROM shop_events"""

# A message value is accepted when it is UTF-8 text of one JSON object.
_ACCEPTED = (
    "(CASE WHEN v IS NULL OR trim(v) = '' OR NOT coalesce(json_valid(v), false) THEN false "
    "ELSE json_type(CASE WHEN json_valid(v) AND trim(v) <> '' THEN v ELSE '{}' END) = 'OBJECT' END)"
)

MESSAGE_REJECTS_SQL = (
    "SELECT topic_partition, msg_offset, v AS raw_value FROM (SELECT *, decode(msg_value) AS v FROM bus_messages) "
    "WHERE NOT coalesce(" + _ACCEPTED + ", false)"
)

DECODED_MESSAGES_SQL = (
    "SELECT "
    + ", ".join(
        f"json_extract_string(v, '$.{c}') AS {c}"
        for c in ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"]
    )
    + " FROM (SELECT CASE WHEN "
    + _ACCEPTED
    + " THEN v END AS v FROM (SELECT decode(msg_value) AS v FROM bus_messages)) WHERE v IS NOT NULL"
)

REFERENCE_SQL.update({"event_message_encode": ENCODE_SQL, "bus_message_rejects": MESSAGE_REJECTS_SQL})

_NINE = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"

COMPACTED_RAW_SQL = f"SELECT {_NINE} FROM shop_events UNION ALL SELECT {_NINE} FROM bronze_arrivals"

REFERENCE_SQL["bronze_compaction"] = COMPACTED_RAW_SQL


# Every two products that share an order, by joining the orders' products with themselves.
BOUGHT_TOGETHER_SQL = _with_clean() + """, items AS (
  SELECT DISTINCT user_session AS o, product_id AS p FROM clean WHERE event_type = 'purchase' AND user_session IS NOT NULL),
sold AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT a AS product_a, b AS product_b, pairs.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
  pairs.n / x.n AS confidence_ab, pairs.n / y.n AS confidence_ba,
  pairs.n * (SELECT count(DISTINCT o) FROM items)::DOUBLE / (x.n * y.n) AS lift
FROM pairs JOIN sold x ON x.p = a JOIN sold y ON y.p = b"""

# Each cart with all later purchases and removals of its product by its user; the first one counts.
CART_OUTCOMES_SQL = _with_clean() + """, carts AS (SELECT row_number() OVER () AS id, * FROM clean WHERE event_type = 'cart'),
later AS (
  SELECT c.id, e.event_time AS t, e.event_type AS kind,
    row_number() OVER (PARTITION BY c.id ORDER BY e.event_time, e.event_type) AS n
  FROM carts c JOIN clean e ON e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_time >= c.event_time
  WHERE e.event_type IN ('purchase', 'remove_from_cart')),
ended AS (
  SELECT c.*, l.t, l.kind, EXISTS (
    SELECT 1 FROM clean p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
      AND p.event_time = l.t AND p.user_session = c.user_session) AS here
  FROM carts c LEFT JOIN later l ON l.id = c.id AND l.n = 1)
SELECT main_category, count(*) AS carts, count(*) FILTER (WHERE kind = 'purchase' AND here) AS bought_in_session,
  count(*) FILTER (WHERE kind = 'purchase' AND NOT here) AS bought_elsewhere,
  count(*) FILTER (WHERE kind = 'remove_from_cart') AS removed, count(*) FILTER (WHERE kind IS NULL) AS left_open,
  coalesce(sum(price) FILTER (WHERE kind IS NULL), 0) AS left_value,
  avg(date_diff('second', event_time, t) / 3600) FILTER (WHERE kind = 'purchase') AS avg_hours_to_purchase
FROM ended GROUP BY main_category"""

# The run-by-run clean table against the clean rows of all raw rows together.
_KEYS = "event_time, event_type, product_id, category_id, brand, price, user_id, user_session"
CLEAN_CORRECTION_SQL = (
    INCREMENTAL_CLEAN_CTE.rstrip() + ",\n" + CLEAN_CTE.replace("shop_events", "loads") + f"""
SELECT 'remove' AS action, CASE WHEN user_id IN (SELECT user_id FROM bots) THEN 'bot_user' ELSE 'spam_session' END AS reason, *
FROM (SELECT {_KEYS} FROM clean_runs EXCEPT SELECT {_KEYS} FROM clean)
UNION ALL
SELECT 'add', NULL, * FROM (SELECT {_KEYS} FROM clean EXCEPT SELECT {_KEYS} FROM clean_runs)"""
)

COMPACTED_STREAM_SQL = (
    f"SELECT {_NINE}, false AS after_compaction FROM shop_events "
    f"UNION ALL SELECT {_NINE}, run_no > 3 FROM bronze_arrivals"
)

REFERENCE_SQL.update(
    {
        "products_bought_together": BOUGHT_TOGETHER_SQL,
        "cart_item_outcomes": CART_OUTCOMES_SQL,
        "bronze_compaction_stream_reader": COMPACTED_STREAM_SQL,
    }
)

# Each cart second with all that the user did in the day after it, and each product with all that followed its latest cart.
CART_REMINDERS_SQL = _with_clean() + """, due AS (
  SELECT DISTINCT user_id, event_time AS t, event_time + INTERVAL 24 HOURS AS remind_at FROM clean c
  WHERE event_type = 'cart' AND event_time + INTERVAL 24 HOURS <= (SELECT max(event_time) FROM clean)
    AND NOT EXISTS (SELECT 1 FROM clean e WHERE e.user_id = c.user_id AND e.event_time <= c.event_time + INTERVAL 24 HOURS
      AND (e.event_type = 'cart' AND e.event_time > c.event_time OR e.event_type = 'purchase' AND e.event_time >= c.event_time))),
carted AS (
  SELECT d.user_id, d.remind_at, c.product_id, max(c.event_time) AS at, arg_max(c.price, (c.event_time, c.price)) AS price
  FROM due d JOIN clean c ON c.user_id = d.user_id AND c.event_type = 'cart' AND c.event_time <= d.t GROUP BY ALL)
SELECT user_id, remind_at, product_id, price FROM carted c
WHERE NOT EXISTS (SELECT 1 FROM clean e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
  AND e.event_type IN ('purchase', 'remove_from_cart') AND e.event_time BETWEEN c.at AND c.remind_at)"""
