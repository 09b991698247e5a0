"""DuckDB SQL stating what each report returns, over the raw feeds as views.

Each constant is an independent statement of a report's definition, written
directly against the landed feeds (``raw_order_lines`` and so on) rather than
through the Spark code, so a test can run both and compare. The constants
share a few common table expressions: the calendar and the counted facts.
"""

# Calendar: every day 2019-01-01 to 2026-01-20 with its yyyyMMdd key.
_CAL = """cal AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2026-01-21', INTERVAL 1 DAY) t(d)
)"""

# Counted facts: the rows the funnel measures count (calendar filter applied by joining cal).
_WEB = "web AS (SELECT * FROM raw_web_events WHERE customer_id IS NOT NULL AND date_key IS NOT NULL)"
_LEADS = "leads AS (SELECT * FROM raw_lead_events WHERE customer_id IS NOT NULL AND date_key IS NOT NULL)"
_LINES = (
    "lines AS (SELECT * FROM raw_order_lines "
    "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0)"
)

# Daily all-status revenue, zero-filled over the calendar.
_DAILY_REVENUE = f"""{_CAL}, {_LINES},
o AS (SELECT date_key, sum(revenue) AS revenue FROM lines GROUP BY date_key),
daily AS (SELECT cal.*, CAST(coalesce(o.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM cal LEFT JOIN o USING (date_key))"""

# First sighting of a dimension row: lowest batch_no, then line_no.
_FIRST_CUSTOMER = """cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_no, line_no) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
)"""

DAILY_FUNNEL = f"""
WITH {_CAL}, {_WEB}, {_LEADS}, {_LINES},
s AS (SELECT date_key, count(DISTINCT session_id) AS sessions FROM web GROUP BY date_key),
l AS (SELECT date_key, count(DISTINCT lead_id) AS leads FROM leads GROUP BY date_key),
o AS (SELECT date_key, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue FROM lines GROUP BY date_key)
SELECT cal.full_date, cal.date_key, cal.year, cal.week_of_year,
       CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(l.leads, 0) AS BIGINT) AS leads,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(coalesce(o.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM cal LEFT JOIN s USING (date_key) LEFT JOIN l USING (date_key) LEFT JOIN o USING (date_key)
"""

RUNNING_REVENUE = f"""
WITH {_DAILY_REVENUE}
SELECT full_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(32,2)) AS running_revenue
FROM daily
"""

WOW_REVENUE = f"""
WITH {_DAILY_REVENUE},
w AS (SELECT year, week_of_year, min(full_date) AS full_date, sum(revenue) AS revenue FROM daily GROUP BY 1, 2),
p AS (SELECT year, week_of_year, full_date, revenue, lag(revenue) OVER (ORDER BY year, week_of_year) AS last_week FROM w)
SELECT full_date, CAST(revenue AS DECIMAL(32,2)) AS revenue, CAST(last_week AS DECIMAL(32,2)) AS last_week,
       CAST(coalesce(revenue - last_week, revenue) AS DECIMAL(33,2)) AS wow_difference
FROM p
"""

WOW_REVENUE_ISO_WEEKS = f"""
WITH {_DAILY_REVENUE},
w AS (SELECT CAST(full_date - (isodow(full_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start, sum(revenue) AS revenue
      FROM daily GROUP BY 1),
p AS (SELECT week_start, revenue, lag(revenue) OVER (ORDER BY week_start) AS last_week FROM w)
SELECT week_start, CAST(revenue AS DECIMAL(32,2)) AS revenue, CAST(last_week AS DECIMAL(32,2)) AS last_week,
       CAST(coalesce(revenue - last_week, revenue) AS DECIMAL(33,2)) AS wow_difference
FROM p
"""

YOY_DAILY_REVENUE = f"""
WITH {_DAILY_REVENUE},
p AS (SELECT full_date, revenue,
             lag(revenue) OVER (PARTITION BY month(full_date), day(full_date) ORDER BY year(full_date)) AS last_year
      FROM daily)
SELECT full_date, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(last_year AS DECIMAL(22,2)) AS last_year,
       CAST(coalesce(revenue - last_year, revenue) AS DECIMAL(23,2)) AS yoy_difference
FROM p
"""

YOY_ON_DATE = f"SELECT * FROM ({YOY_DAILY_REVENUE}) WHERE full_date = DATE '2024-02-29'"

YOY_TWO_DATES = f"""
WITH y AS ({YOY_DAILY_REVENUE}),
a AS (SELECT * FROM y WHERE full_date = DATE '2024-11-29'),
b AS (SELECT * FROM y WHERE full_date = DATE '2023-11-24')
SELECT a.full_date AS first_date, b.full_date AS second_date, a.revenue AS first_revenue, b.revenue AS second_revenue,
       a.yoy_difference AS first_yoy_difference, b.yoy_difference AS second_yoy_difference,
       CAST(a.revenue - b.revenue AS DECIMAL(23,2)) AS revenue_gap,
       CAST(a.yoy_difference - b.yoy_difference AS DECIMAL(24,2)) AS difference_gap
FROM a CROSS JOIN b
"""

_YOY_BY_YEAR = f"""
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(sum(revenue) AS DECIMAL(32,2)) AS revenue,
       CAST(sum(last_year) AS DECIMAL(32,2)) AS last_year, CAST(sum(yoy_difference) AS DECIMAL(33,2)) AS yoy_difference
FROM ({YOY_DAILY_REVENUE}) y
"""

YOY_FOR_YEAR = _YOY_BY_YEAR + " WHERE year(full_date) = 2024 GROUP BY 1"
YOY_TWO_YEARS = _YOY_BY_YEAR + " WHERE year(full_date) IN (2023, 2025) GROUP BY 1"

_WEEK_INPUTS = f"""{_CAL}, {_LEADS}, {_LINES},
l AS (SELECT date_key, count(DISTINCT lead_id) AS leads FROM leads GROUP BY date_key),
o AS (SELECT date_key, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue FROM lines GROUP BY date_key),
daily AS (SELECT cal.full_date, coalesce(l.leads, 0) AS leads, coalesce(o.orders, 0) AS orders,
                 coalesce(o.revenue, 0) AS revenue
          FROM cal LEFT JOIN l USING (date_key) LEFT JOIN o USING (date_key))"""


def _same_week(cs: str, ps: str) -> str:
    return f"""
WITH {_WEEK_INPUTS},
r AS (SELECT DATE '{cs}' AS cs, DATE '{cs}' + 6 AS ce, DATE '{ps}' AS ps, DATE '{ps}' + 6 AS pe),
t AS (SELECT r.cs, r.ce, r.ps, r.pe,
        CAST(coalesce(sum(CASE WHEN full_date BETWEEN r.cs AND r.ce THEN leads END), 0) AS BIGINT) AS leads,
        CAST(coalesce(sum(CASE WHEN full_date BETWEEN r.cs AND r.ce THEN orders END), 0) AS BIGINT) AS orders,
        CAST(coalesce(sum(CASE WHEN full_date BETWEEN r.cs AND r.ce THEN revenue END), 0) AS DECIMAL(32,2)) AS revenue,
        CAST(coalesce(sum(CASE WHEN full_date BETWEEN r.ps AND r.pe THEN leads END), 0) AS BIGINT) AS prior_leads,
        CAST(coalesce(sum(CASE WHEN full_date BETWEEN r.ps AND r.pe THEN orders END), 0) AS BIGINT) AS prior_orders,
        CAST(coalesce(sum(CASE WHEN full_date BETWEEN r.ps AND r.pe THEN revenue END), 0) AS DECIMAL(32,2))
          AS prior_revenue
      FROM r LEFT JOIN daily ON true GROUP BY r.cs, r.ce, r.ps, r.pe)
SELECT cs AS current_start, ce AS current_end, ps AS prior_start, pe AS prior_end,
       leads, orders, revenue, prior_leads, prior_orders, prior_revenue,
       leads - prior_leads AS leads_diff, orders - prior_orders AS orders_diff,
       CAST(revenue - prior_revenue AS DECIMAL(33,2)) AS revenue_diff
FROM t
"""


# 2024-11-27 is a Wednesday: its week starts Monday 2024-11-25; 365 days earlier is 2023-11-28,
# and the Monday 364 days before 2024-11-25 is 2023-11-27.
SAME_WEEK_LAST_YEAR = _same_week("2024-11-25", "2023-11-28")
SAME_WEEK_LAST_YEAR_ALIGNED = _same_week("2024-11-25", "2023-11-27")

REVENUE_ON_DATE = f"WITH {_DAILY_REVENUE} SELECT full_date, revenue FROM daily WHERE full_date = DATE '2024-11-29'"

ORDERS_ON_DATE = f"""
WITH {_CAL}, {_LINES},
o AS (SELECT date_key, count(DISTINCT order_id) AS orders FROM lines GROUP BY date_key)
SELECT cal.full_date, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders
FROM cal LEFT JOIN o USING (date_key) WHERE cal.full_date = DATE '2024-11-29'
"""

RUNNING_REVENUE_ON_DATE = (
    f"SELECT full_date, running_revenue FROM ({RUNNING_REVENUE}) WHERE full_date = DATE '2024-11-29'"
)
LATEST_RUNNING_REVENUE = (
    f"SELECT full_date, running_revenue FROM ({RUNNING_REVENUE}) ORDER BY full_date DESC LIMIT 1"
)
LATEST_WOW = f"SELECT * FROM ({WOW_REVENUE}) ORDER BY full_date DESC LIMIT 1"
LATEST_YOY = f"SELECT * FROM ({YOY_DAILY_REVENUE}) ORDER BY full_date DESC LIMIT 1"

# 2024-12-31 lies in calendar year 2024 and ISO week 1.
WOW_FOR_DATE = f"""
WITH {_DAILY_REVENUE},
w AS (SELECT year, week_of_year, min(full_date) AS full_date, sum(revenue) AS revenue FROM daily GROUP BY 1, 2),
p AS (SELECT year, week_of_year, full_date, revenue, lag(revenue) OVER (ORDER BY year, week_of_year) AS last_week FROM w)
SELECT full_date, CAST(revenue AS DECIMAL(32,2)) AS revenue, CAST(last_week AS DECIMAL(32,2)) AS last_week,
       CAST(coalesce(revenue - last_week, revenue) AS DECIMAL(33,2)) AS wow_difference
FROM p WHERE year = 2024 AND week_of_year = 1
"""

TOTAL_REVENUE = f"""
WITH {_DAILY_REVENUE}
SELECT CAST(sum(revenue) AS DECIMAL(32,2)) AS revenue, max(full_date) AS snapshot FROM daily
"""

REVENUE_FOR_YEAR = f"""
WITH {_DAILY_REVENUE}
SELECT year, CAST(sum(revenue) AS DECIMAL(32,2)) AS revenue FROM daily WHERE year = 2024 GROUP BY year
"""

DAILY_COMPLETED_REVENUE = f"""
WITH {_CAL}, {_LINES}
SELECT cal.full_date, cal.year, CAST(sum(revenue) AS DECIMAL(22,2)) AS daily_revenue
FROM lines JOIN cal USING (date_key) WHERE order_status = 'completed'
GROUP BY cal.full_date, cal.year
"""

WEEKLY_COMPLETED_REVENUE = f"""
WITH {_CAL}, {_LINES}
SELECT cal.year, cal.week_of_year, min(cal.full_date) AS week_start_date,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS weekly_revenue
FROM lines JOIN cal USING (date_key) WHERE order_status = 'completed'
GROUP BY cal.year, cal.week_of_year
"""

YTD_REVENUE = f"""
SELECT full_date, year, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY year ORDER BY full_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32,2)) AS running_total_revenue
FROM ({DAILY_COMPLETED_REVENUE}) d
"""

# Percentages round half away from zero: computed on integer cents to avoid binary ties.
YOY_WEEKLY_REVENUE = f"""
WITH w AS ({WEEKLY_COMPLETED_REVENUE}),
p AS (SELECT *, lag(weekly_revenue) OVER (PARTITION BY week_of_year ORDER BY year) AS prior FROM w)
SELECT year, week_of_year, week_start_date, weekly_revenue,
       CAST(prior AS DECIMAL(22,2)) AS prior_year_same_week_revenue,
       CAST(weekly_revenue - prior AS DECIMAL(23,2)) AS yoy_delta,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL
            ELSE round(CAST(weekly_revenue - prior AS DECIMAL(38,6)) * 100 / CAST(prior AS DECIMAL(38,6)), 1)::DOUBLE
       END AS yoy_pct_change
FROM p
"""

CLEAN_CUSTOMERS = """
SELECT customer_id, trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment,
       trim(region, ' ') AS region, signup_date, batch_no, line_no
FROM raw_customers
"""

CLEAN_CHANNELS = """
SELECT trim(channel_name, ' ') AS channel_name, trim(channel_category, ' ') AS channel_category, batch_no, line_no
FROM raw_channels
"""

CLEAN_PRODUCTS = """
SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, unit_price,
       batch_no, line_no
FROM raw_products WHERE unit_price > 0
"""

CLEAN_WEB_EVENTS = "SELECT * FROM raw_web_events WHERE customer_id IS NOT NULL AND date_key IS NOT NULL"
CLEAN_LEAD_EVENTS = "SELECT * FROM raw_lead_events WHERE customer_id IS NOT NULL AND date_key IS NOT NULL"
CLEAN_ORDERS = (
    "SELECT * FROM raw_order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0"
)

_EVENT_DATE = """CASE WHEN length(CAST(date_key AS VARCHAR)) = 8
     THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END"""

DERIVE_EVENT_DATE = f"SELECT *, {_EVENT_DATE} AS event_date FROM raw_web_events"

LINE_REVENUE = """
SELECT order_id, quantity, unit_price, revenue, CAST(quantity * unit_price AS DECIMAL(12,2)) AS line_revenue
FROM raw_order_lines
"""

ORDER_LINES_ON_DAY = f"SELECT *, {_EVENT_DATE} AS event_date FROM raw_order_lines WHERE date_key = 20241129"

FACT_WITH_CALENDAR = f"""
WITH {_CAL}
SELECT o.order_id, o.date_key, o.customer_id, o.channel_name, o.product_id, o.quantity, o.revenue, o.order_status,
       cal.full_date, cal.year, cal.quarter, cal.month, cal.week_of_year
FROM raw_order_lines o JOIN cal USING (date_key)
"""

DAILY_SESSIONS = (
    f"WITH {_WEB} SELECT date_key, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions FROM web GROUP BY date_key"
)
DAILY_LEADS = (
    f"WITH {_LEADS} SELECT date_key, CAST(count(DISTINCT lead_id) AS BIGINT) AS leads FROM leads GROUP BY date_key"
)
DAILY_ORDERS = f"""
WITH {_LINES}
SELECT date_key, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM lines GROUP BY date_key
"""

ORDER_HEADERS = f"""
WITH {_LINES}
SELECT order_id, date_key, customer_id, channel_name, CAST(sum(revenue) AS DECIMAL(22,2)) AS order_total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_items, max(order_status COLLATE "binary") AS order_status
FROM lines GROUP BY order_id, date_key, customer_id, channel_name
"""

STAGE_EVENTS = f"""
WITH {_WEB}, {_LEADS}, {_LINES}
SELECT date_key, customer_id, 'web_visit' AS stage FROM web
UNION ALL SELECT date_key, customer_id, 'lead_created' FROM leads WHERE lead_status = 'created'
UNION ALL SELECT date_key, customer_id, 'opportunity' FROM leads WHERE lead_status = 'opportunity'
UNION ALL SELECT date_key, customer_id, 'order' FROM lines WHERE order_status = 'completed'
"""

WEEKLY_STAGE_COUNTS = f"""
WITH {_CAL}, st AS ({STAGE_EVENTS})
SELECT cal.year, cal.week_of_year, st.stage, min(cal.full_date) AS week_start_date,
       CAST(count(DISTINCT st.customer_id) AS BIGINT) AS distinct_customers
FROM st JOIN cal USING (date_key)
GROUP BY cal.year, cal.week_of_year, st.stage
"""

WEEKLY_STAGE_PIVOT = f"""
SELECT year, week_of_year, week_start_date,
       CAST(max(CASE WHEN stage = 'web_visit' THEN distinct_customers END) AS BIGINT) AS web_visits,
       CAST(max(CASE WHEN stage = 'lead_created' THEN distinct_customers END) AS BIGINT) AS leads,
       CAST(max(CASE WHEN stage = 'opportunity' THEN distinct_customers END) AS BIGINT) AS opportunities,
       CAST(max(CASE WHEN stage = 'order' THEN distinct_customers END) AS BIGINT) AS order_count
FROM ({WEEKLY_STAGE_COUNTS}) c
GROUP BY year, week_of_year, week_start_date
"""


def _pct(num: str, den: str) -> str:
    return (
        f"CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
        f"ELSE round(CAST({num} AS DECIMAL(38,6)) * 100 / CAST({den} AS DECIMAL(38,6)), 1)::DOUBLE END"
    )


_CONVERSION_COLUMNS = f"""year, week_of_year, week_start_date, web_visits, leads, opportunities, order_count,
       {_pct('leads', 'web_visits')} AS visit_to_lead_pct,
       {_pct('opportunities', 'leads')} AS lead_to_opportunity_pct,
       {_pct('order_count', 'opportunities')} AS opportunity_to_order_pct"""

WEEKLY_CONVERSION = f"SELECT {_CONVERSION_COLUMNS} FROM ({WEEKLY_STAGE_PIVOT}) p"

WEEKLY_CONVERSION_MERGED_WEEKS = f"""
SELECT {_CONVERSION_COLUMNS} FROM (
  SELECT year, week_of_year, min(week_start_date) AS week_start_date,
         CAST(max(CASE WHEN stage = 'web_visit' THEN distinct_customers END) AS BIGINT) AS web_visits,
         CAST(max(CASE WHEN stage = 'lead_created' THEN distinct_customers END) AS BIGINT) AS leads,
         CAST(max(CASE WHEN stage = 'opportunity' THEN distinct_customers END) AS BIGINT) AS opportunities,
         CAST(max(CASE WHEN stage = 'order' THEN distinct_customers END) AS BIGINT) AS order_count
  FROM ({WEEKLY_STAGE_COUNTS}) c GROUP BY year, week_of_year) p
"""

WOW_STAGE_COUNTS = f"""
WITH c AS ({WEEKLY_STAGE_COUNTS}),
p AS (SELECT *, lag(distinct_customers) OVER (PARTITION BY stage ORDER BY year, week_of_year) AS prior FROM c)
SELECT year, week_of_year, stage, week_start_date, distinct_customers,
       CAST(prior AS BIGINT) AS prior_week_customers, CAST(distinct_customers - prior AS BIGINT) AS wow_delta,
       {_pct('(distinct_customers - prior)', 'prior')} AS wow_pct_change
FROM p
"""

WOW_STAGE_COUNTS_GAP_FILLED = f"""
WITH {_CAL}, c AS ({WEEKLY_STAGE_COUNTS}),
weeks AS (SELECT DISTINCT year, week_of_year FROM cal),
stages AS (SELECT * FROM (VALUES ('web_visit'), ('lead_created'), ('opportunity'), ('order')) s(stage)),
g AS (SELECT w.year, w.week_of_year, s.stage, CAST(coalesce(c.distinct_customers, 0) AS BIGINT) AS distinct_customers
      FROM weeks w CROSS JOIN stages s
      LEFT JOIN c ON c.year = w.year AND c.week_of_year = w.week_of_year AND c.stage = s.stage),
p AS (SELECT *, lag(distinct_customers) OVER (PARTITION BY stage ORDER BY year, week_of_year) AS prior FROM g)
SELECT year, week_of_year, stage, distinct_customers, CAST(prior AS BIGINT) AS prior_week_customers,
       CAST(distinct_customers - prior AS BIGINT) AS wow_delta,
       {_pct('(distinct_customers - prior)', 'prior')} AS wow_pct_change
FROM p
"""

FUNNEL_KPIS = f"""
WITH {_CAL}, {_WEB}, {_LEADS}, {_LINES},
w AS (SELECT count(DISTINCT session_id) AS sessions FROM web JOIN cal USING (date_key)),
l AS (SELECT count(DISTINCT lead_id) AS leads FROM leads JOIN cal USING (date_key)),
o AS (SELECT count(DISTINCT order_id) AS orders, sum(revenue) AS revenue FROM lines JOIN cal USING (date_key))
SELECT CAST(sessions AS BIGINT) AS sessions, CAST(leads AS BIGINT) AS leads, CAST(orders AS BIGINT) AS orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CASE WHEN sessions = 0 THEN NULL ELSE orders::DOUBLE / sessions END AS conversion_rate
FROM w, l, o
"""

FUNNEL_PROGRESSION = f"""
WITH {_CAL}, {_WEB}, {_LEADS}, {_LINES},
n AS (
  SELECT 1 AS step, 'visits' AS stage, count(DISTINCT session_id) AS c FROM web JOIN cal USING (date_key)
  UNION ALL SELECT 2, 'leads', count(DISTINCT lead_id) FROM leads JOIN cal USING (date_key)
  UNION ALL SELECT 3, 'opportunities', count(DISTINCT lead_id) FROM leads JOIN cal USING (date_key)
            WHERE lead_status = 'opportunity'
  UNION ALL SELECT 4, 'orders', count(DISTINCT order_id) FROM lines JOIN cal USING (date_key))
SELECT CAST(step AS INTEGER) AS step, stage, CAST(c AS BIGINT) AS count,
       CASE WHEN lag(c) OVER (ORDER BY step) = 0 THEN NULL ELSE 100.0 * c / lag(c) OVER (ORDER BY step) END::DOUBLE
         AS pct_of_previous,
       CASE WHEN first_value(c) OVER (ORDER BY step) = 0 THEN NULL
            ELSE 100.0 * c / first_value(c) OVER (ORDER BY step) END::DOUBLE AS pct_of_first
FROM n
"""

RUNNING_REVENUE_VS_LAST_YEAR = f"""
WITH {_DAILY_REVENUE},
y AS (SELECT full_date, sum(revenue) OVER (PARTITION BY year ORDER BY full_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd FROM daily)
SELECT c.full_date, CAST(c.ytd AS DECIMAL(32,2)) AS running_revenue, CAST(p.ytd AS DECIMAL(32,2)) AS last_year_running
FROM y c LEFT JOIN y p ON p.full_date = CAST(c.full_date - INTERVAL 1 YEAR AS DATE)
WHERE year(c.full_date) = 2024
"""

REVENUE_YOY_GROWTH = f"""
WITH {_DAILY_REVENUE},
y AS (SELECT year, sum(revenue) AS revenue FROM daily GROUP BY year),
p AS (SELECT year, revenue, lag(revenue) OVER (ORDER BY year) AS last_year FROM y)
SELECT year, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(last_year AS DECIMAL(22,2)) AS last_year,
       CAST(revenue - last_year AS DECIMAL(23,2)) AS change,
       CASE WHEN last_year IS NULL OR last_year = 0 THEN NULL
            ELSE 100.0 * CAST(revenue - last_year AS DOUBLE) / CAST(last_year AS DOUBLE) END AS growth_pct
FROM p
"""

MONTHLY_REVENUE_COMPARISON = f"""
WITH {_DAILY_REVENUE},
m AS (SELECT year, month, sum(revenue) AS revenue FROM daily GROUP BY year, month)
SELECT c.year, c.month, CAST(c.revenue AS DECIMAL(22,2)) AS revenue, CAST(p.revenue AS DECIMAL(22,2)) AS last_year,
       CAST(c.revenue - p.revenue AS DECIMAL(23,2)) AS change
FROM m c LEFT JOIN m p ON p.year = c.year - 1 AND p.month = c.month
"""

_DIM_FACTS = f"""{_CAL}, {_WEB}, {_LEADS}, {_LINES},
cw AS (SELECT web.* FROM web JOIN cal USING (date_key)),
cl AS (SELECT leads.* FROM leads JOIN cal USING (date_key)),
co AS (SELECT lines.* FROM lines JOIN cal USING (date_key))"""

CUSTOMER_FUNNEL = f"""
WITH {_DIM_FACTS}, {_FIRST_CUSTOMER},
s AS (SELECT customer_id, count(DISTINCT session_id) AS n FROM cw GROUP BY 1),
l AS (SELECT customer_id, count(DISTINCT lead_id) AS n FROM cl GROUP BY 1),
o AS (SELECT customer_id, count(DISTINCT order_id) AS n, sum(revenue) AS r FROM co GROUP BY 1)
SELECT c.customer_id, trim(c.customer_name, ' ') AS customer_name, trim(c.segment, ' ') AS segment,
       trim(c.region, ' ') AS region, c.signup_date,
       CAST(coalesce(s.n, 0) AS BIGINT) AS website_sessions, CAST(coalesce(l.n, 0) AS BIGINT) AS total_leads,
       CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders, CAST(coalesce(o.r, 0) AS DECIMAL(22,2)) AS total_revenue
FROM cust c LEFT JOIN s USING (customer_id) LEFT JOIN l USING (customer_id) LEFT JOIN o USING (customer_id)
"""

TOP_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id COLLATE "binary") AS INTEGER) AS rank,
       customer_id, customer_name, segment, region, website_sessions, total_leads, total_orders, total_revenue
FROM ({CUSTOMER_FUNNEL}) f
ORDER BY total_revenue DESC, customer_id COLLATE "binary" LIMIT 10
"""

CHANNEL_PERFORMANCE = f"""
WITH {_DIM_FACTS},
ch AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_name ORDER BY batch_no, line_no) AS rn FROM raw_channels) WHERE rn = 1),
s AS (SELECT channel_name, count(DISTINCT session_id) AS n FROM cw GROUP BY 1),
l AS (SELECT channel_name, count(DISTINCT lead_id) AS n FROM cl GROUP BY 1),
o AS (SELECT channel_name, count(DISTINCT order_id) AS n, sum(revenue) AS r FROM co GROUP BY 1)
SELECT ch.channel_name, trim(ch.channel_category, ' ') AS channel_category,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sessions, CAST(coalesce(l.n, 0) AS BIGINT) AS leads,
       CAST(coalesce(o.n, 0) AS BIGINT) AS orders, CAST(coalesce(o.r, 0) AS DECIMAL(22,2)) AS revenue
FROM ch LEFT JOIN s USING (channel_name) LEFT JOIN l USING (channel_name) LEFT JOIN o USING (channel_name)
"""

PRODUCT_SALES = f"""
WITH {_CAL}, {_LINES},
p AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_no, line_no) AS rn
  FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1 AND unit_price > 0),
o AS (SELECT product_id, sum(quantity) AS u, count(DISTINCT order_id) AS n, sum(revenue) AS r
      FROM lines JOIN cal USING (date_key) GROUP BY 1)
SELECT p.product_id, trim(p.product_name, ' ') AS product_name, trim(p.category, ' ') AS category,
       CAST(coalesce(o.u, 0) AS BIGINT) AS units_sold, CAST(coalesce(o.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.r, 0) AS DECIMAL(22,2)) AS revenue
FROM p LEFT JOIN o USING (product_id)
"""

TOP_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id COLLATE "binary") AS INTEGER) AS rank, *
FROM ({PRODUCT_SALES}) s
ORDER BY revenue DESC, product_id COLLATE "binary" LIMIT 10
"""

REVENUE_BY_REGION = f"""
WITH {_CAL}, {_LINES}, {_FIRST_CUSTOMER},
r AS (SELECT trim(c.region, ' ') AS region, sum(l.revenue) AS revenue
      FROM lines l JOIN cal USING (date_key) JOIN cust c USING (customer_id) GROUP BY 1)
SELECT region, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
FROM r
"""

SIGNUP_COHORT_ACTIVITY = f"""
WITH {_CAL}, {_WEB}, {_FIRST_CUSTOMER},
c AS (SELECT customer_id, date_trunc('month', signup_date) AS cohort_month FROM cust WHERE signup_date IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT DISTINCT web.customer_id, date_trunc('month', cal.full_date) AS activity_month
      FROM web JOIN cal USING (date_key)),
j AS (SELECT c.cohort_month, a.activity_month, count(*) AS active_customers
      FROM a JOIN c USING (customer_id) WHERE a.activity_month >= c.cohort_month GROUP BY 1, 2)
SELECT CAST(j.cohort_month AS DATE) AS cohort_month, CAST(j.activity_month AS DATE) AS activity_month,
       CAST(date_diff('month', j.cohort_month, j.activity_month) AS INTEGER) AS months_since,
       CAST(sz.cohort_size AS BIGINT) AS cohort_size, CAST(j.active_customers AS BIGINT) AS active_customers
FROM j JOIN sz USING (cohort_month)
"""

SLICE_STAR = f"""
WITH {_DIM_FACTS}, {_FIRST_CUSTOMER},
eu AS (SELECT customer_id FROM cust WHERE trim(region, ' ') = 'Europe'),
f AS (
  SELECT 'web' AS fact, date_key, customer_id, channel_name, session_id AS item_id,
         CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS DECIMAL(12,2)) AS revenue FROM cw
  UNION ALL SELECT 'lead', date_key, customer_id, channel_name, lead_id, NULL, NULL FROM cl
  UNION ALL SELECT 'order', date_key, customer_id, channel_name, order_id, product_id, revenue FROM co)
SELECT f.* FROM f
WHERE f.date_key BETWEEN 20240101 AND 20241231 AND f.channel_name = 'Search Ads'
  AND f.customer_id IN (SELECT customer_id FROM eu)
"""

METRIC_REQUESTS = f"""
WITH {_DAILY_REVENUE},
rr AS (SELECT full_date, sum(revenue) OVER (ORDER BY full_date) AS running_revenue FROM daily),
w0 AS (SELECT year, week_of_year, min(full_date) AS full_date, sum(revenue) AS revenue FROM daily GROUP BY 1, 2),
w AS (SELECT *, lag(revenue) OVER (ORDER BY year, week_of_year) AS last_week FROM w0),
y0 AS (SELECT full_date, revenue,
              lag(revenue) OVER (PARTITION BY month(full_date), day(full_date) ORDER BY year(full_date)) AS last_year
       FROM daily),
yy AS (SELECT year(full_date) AS year, sum(revenue) AS revenue, sum(last_year) AS last_year,
              sum(coalesce(revenue - last_year, revenue)) AS diff FROM y0 GROUP BY 1),
q AS (SELECT request_id,
        CASE WHEN m IS NULL OR m = '' OR m IN ('running_total', 'running-total', 'running') THEN 'running_total'
             WHEN m IN ('wow', 'week_over_week', 'week-over-week') THEN 'wow'
             WHEN m IN ('yoy', 'year_over_year', 'year-over-year') THEN 'yoy'
             ELSE 'unsupported' END AS metric,
        coalesce(ask_date, DATE '2024-01-15') AS d, ask_year
      FROM (SELECT *, lower(trim(metric, ' ' || chr(9))) AS m FROM metric_asks) a)
SELECT q.request_id, q.metric,
  CASE WHEN q.metric = 'running_total' THEN rr.full_date WHEN q.metric = 'wow' THEN w.full_date
       WHEN q.metric = 'yoy' AND q.ask_year IS NULL THEN y0.full_date END AS full_date,
  CASE WHEN q.metric = 'yoy' AND q.ask_year IS NOT NULL THEN CAST(yy.year AS INTEGER) END AS year,
  CAST(CASE WHEN q.metric = 'wow' THEN w.revenue WHEN q.metric = 'yoy' AND q.ask_year IS NOT NULL THEN yy.revenue
            WHEN q.metric = 'yoy' THEN y0.revenue END AS DECIMAL(32,2)) AS revenue,
  CAST(CASE WHEN q.metric = 'wow' THEN w.last_week WHEN q.metric = 'yoy' AND q.ask_year IS NOT NULL THEN yy.last_year
            WHEN q.metric = 'yoy' THEN y0.last_year END AS DECIMAL(32,2)) AS prior,
  CAST(CASE WHEN q.metric = 'wow' THEN coalesce(w.revenue - w.last_week, w.revenue)
            WHEN q.metric = 'yoy' AND q.ask_year IS NOT NULL THEN yy.diff
            WHEN q.metric = 'yoy' THEN coalesce(y0.revenue - y0.last_year, y0.revenue) END AS DECIMAL(33,2)) AS difference,
  CAST(CASE WHEN q.metric = 'running_total' THEN rr.running_revenue END AS DECIMAL(32,2)) AS running_revenue
FROM q
LEFT JOIN rr ON rr.full_date = q.d
LEFT JOIN w ON w.year = year(q.d) AND w.week_of_year = weekofyear(q.d)
LEFT JOIN y0 ON y0.full_date = q.d
LEFT JOIN yy ON yy.year = q.ask_year
"""

# --- quality checks -----------------------------------------------------------------------

_REQUIRED = {
    "raw_channels": ["channel_name", "channel_category"],
    "raw_customers": ["customer_id", "customer_name", "segment", "region", "signup_date"],
    "raw_products": ["product_id", "product_name", "category", "unit_price"],
    "raw_web_events": ["date_key", "customer_id", "channel_name", "event_timestamp", "session_id"],
    "raw_lead_events": ["lead_id", "date_key", "customer_id", "channel_name", "event_timestamp", "lead_status"],
    "raw_order_lines": ["order_id", "date_key", "customer_id", "channel_name", "product_id", "quantity",
                        "unit_price", "revenue", "order_status"],
}

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations "
    f"FROM {t}"
    for t, cols in _REQUIRED.items()
    for c in cols
)

_LENGTHS = {"customer_id": 20, "product_id": 20, "lead_id": 20, "order_id": 20, "segment": 20,
            "channel_category": 20, "customer_name": 120, "product_name": 120, "region": 50, "category": 50,
            "channel_name": 50, "session_id": 40, "page_url": 200}
_COLUMNS = {
    "raw_channels": ["channel_name", "channel_category"],
    "raw_customers": ["customer_id", "customer_name", "segment", "region"],
    "raw_products": ["product_id", "product_name", "category"],
    "raw_web_events": ["customer_id", "channel_name", "session_id", "page_url"],
    "raw_lead_events": ["lead_id", "customer_id", "channel_name", "lead_status"],
    "raw_order_lines": ["order_id", "customer_id", "channel_name", "product_id", "quantity", "order_status"],
}


def _domain_rules(table: str) -> list[tuple[str, str]]:
    cols = _COLUMNS[table]
    rules = []
    if "lead_status" in cols:
        rules.append(("lead_status_domain", "lead_status NOT IN ('created', 'qualified', 'opportunity')"))
    if "order_status" in cols:
        rules.append(("order_status_domain", "order_status NOT IN ('completed', 'cancelled', 'refunded')"))
    if "quantity" in cols:
        rules.append(("quantity_positive", "quantity <= 0"))
    for c, n in _LENGTHS.items():
        if c in cols:
            rules.append((f"{c}_length", f"length({c}) > {n}"))
    return rules


CHECK_DOMAINS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{name}' AS rule, CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS violations "
    f"FROM {t}"
    for t in _COLUMNS
    for name, test in _domain_rules(t)
)

CHECK_UNIQUE = """
SELECT 'raw_customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS copies
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_channels', channel_name, count(*) FROM raw_channels
WHERE channel_name IS NOT NULL GROUP BY channel_name HAVING count(*) > 1
UNION ALL
SELECT 'raw_products', product_id, count(*) FROM raw_products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
"""

_FK_TARGETS = {"customer_id": "raw_customers", "channel_name": "raw_channels", "product_id": "raw_products"}
_FK_COLUMNS = {
    "raw_web_events": ["date_key", "customer_id", "channel_name"],
    "raw_lead_events": ["date_key", "customer_id", "channel_name"],
    "raw_order_lines": ["date_key", "customer_id", "channel_name", "product_id"],
}


def _fk_test(column: str) -> str:
    if column == "date_key":
        return "date_key NOT IN (SELECT date_key FROM cal)"
    return f"{column} NOT IN (SELECT {column} FROM {_FK_TARGETS[column]} WHERE {column} IS NOT NULL)"


CHECK_FOREIGN_KEYS = f"WITH {_CAL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {_fk_test(c)}) AS BIGINT) AS orphans FROM {t}"
    for t, cols in _FK_COLUMNS.items()
    for c in cols
)

# Star-load gate: dimensions checked at first sighting, facts row by row, violations > 0 only.
_FIRSTS = {
    "raw_customers": "customer_id",
    "raw_channels": "channel_name",
    "raw_products": "product_id",
}


def _gate_source(table: str) -> str:
    if table in _FIRSTS:
        k = _FIRSTS[table]
        return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {k} "
                f"ORDER BY batch_no, line_no) AS rn FROM {table} WHERE {k} IS NOT NULL) WHERE rn = 1)")
    return table


def _gate_fk(column: str) -> str:
    if column == "date_key":
        return "date_key NOT IN (SELECT date_key FROM cal)"
    return f"{column} NOT IN (SELECT {column} FROM {_FK_TARGETS[column]} WHERE {column} IS NOT NULL)"


_GATE_PARTS = []
for _t, _cols in _REQUIRED.items():
    _src = _gate_source(_t)
    for _c in _cols:
        _GATE_PARTS.append(
            f"SELECT '{_t}' AS table_name, 'not_null:{_c}' AS rule, count(*) FILTER (WHERE {_c} IS NULL) AS v FROM {_src} x"
        )
    for _name, _test in _domain_rules(_t):
        _GATE_PARTS.append(f"SELECT '{_t}', '{_name}', count(*) FILTER (WHERE {_test}) FROM {_src} x")
    for _c in _FK_COLUMNS.get(_t, []):
        _GATE_PARTS.append(
            f"SELECT '{_t}', 'fk:{_c}', count(*) FILTER (WHERE {_c} IS NOT NULL AND {_gate_fk(_c)}) FROM {_src} x"
        )

VALIDATED_STAR_LOAD = (
    f"WITH {_CAL}, g AS (\n" + "\nUNION ALL\n".join(_GATE_PARTS) + "\n)\n"
    "SELECT table_name, rule, CAST(v AS BIGINT) AS violations FROM g WHERE v > 0"
)

DIM_INSERT_NEW = """
SELECT customer_id, customer_name, segment, region, signup_date, batch_no FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_no, line_no) AS rn
  FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

# --- tables and loads --------------------------------------------------------------------

TABLE_ROW_COUNTS = """
SELECT 'raw_channels' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM raw_channels
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_web_events', count(*) FROM raw_web_events
UNION ALL SELECT 'raw_lead_events', count(*) FROM raw_lead_events
UNION ALL SELECT 'raw_order_lines', count(*) FROM raw_order_lines
UNION ALL SELECT 'metric_asks', count(*) FROM metric_asks
"""

TABLE_PREVIEW = """
SELECT * FROM raw_customers ORDER BY customer_id COLLATE "binary", batch_no, line_no LIMIT 5
"""

RAW_FEED_CSV_ROUNDTRIP = "SELECT * FROM raw_customers"
RELATIONAL_EXPORT_ROUNDTRIP = "SELECT * FROM raw_products"

BRONZE_BACKFILL_BY_YEAR = f"""
WITH f AS (
  SELECT 'web_events' AS table_name, {_EVENT_DATE} AS event_date FROM raw_web_events
  UNION ALL SELECT 'lead_events', {_EVENT_DATE} FROM raw_lead_events
  UNION ALL SELECT 'order_lines', {_EVENT_DATE} FROM raw_order_lines)
SELECT table_name, CAST(year(event_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows_loaded
FROM f WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

PARTITION_REGRAIN = f"""
SELECT * FROM (SELECT *, {_EVENT_DATE} AS event_date FROM raw_order_lines) WHERE event_date IS NOT NULL
"""

SILVER_REFRESH = f"""
WITH {_CAL}
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM cal
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM raw_customers
UNION ALL SELECT 'dim_channel', count(DISTINCT channel_name) FROM raw_channels
UNION ALL SELECT 'dim_product', count(*) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_no, line_no) AS rn
  FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1 AND unit_price > 0
UNION ALL SELECT 'fact_web_events', count(*) FROM raw_web_events WHERE customer_id IS NOT NULL AND date_key IS NOT NULL
UNION ALL SELECT 'fact_lead_events', count(*) FROM raw_lead_events WHERE customer_id IS NOT NULL AND date_key IS NOT NULL
UNION ALL SELECT 'fact_orders', count(*) FROM raw_order_lines
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0
"""

GOLD_BUILD = f"""
WITH {_CAL}, {_WEB}, {_LEADS}, {_LINES},
s AS (SELECT date_key, count(DISTINCT session_id) AS sessions FROM web GROUP BY date_key),
l AS (SELECT date_key, count(DISTINCT lead_id) AS leads FROM leads GROUP BY date_key),
o AS (SELECT date_key, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue FROM lines GROUP BY date_key)
SELECT cal.date_key, cal.full_date, CAST(isodow(cal.full_date) AS INTEGER) AS day_of_week,
       dayname(cal.full_date) AS day_name, cal.week_of_year, cal.month, monthname(cal.full_date) AS month_name,
       cal.quarter, cal.year, isodow(cal.full_date) >= 6 AS is_weekend,
       CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(l.leads, 0) AS BIGINT) AS leads,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(coalesce(o.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM cal LEFT JOIN s USING (date_key) LEFT JOIN l USING (date_key) LEFT JOIN o USING (date_key)
"""

INCREMENTAL_DAILY_REFRESH = (
    f"SELECT full_date, date_key, sessions, leads, orders, revenue FROM ({DAILY_FUNNEL}) d"
)

METRIC_TABLES_REFRESH = f"""
WITH {_CAL}
SELECT 'gold_running_total' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM cal
UNION ALL SELECT 'gold_week_over_week', count(*) FROM (SELECT DISTINCT year, week_of_year FROM cal)
UNION ALL SELECT 'gold_year_over_year', count(*) FROM cal
"""

# Order lines whose non-null customer, channel or product is not in its dimension feed.
UNRESOLVED_ORDER_LINES = """
SELECT o.* FROM raw_order_lines o
WHERE (o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))
   OR (o.channel_name IS NOT NULL AND o.channel_name NOT IN (SELECT channel_name FROM raw_channels))
   OR (o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL))
"""

# --- activity and freshness --------------------------------------------------------------

LEAD_STAGE_DURATIONS = f"""
WITH {_LEADS},
p AS (SELECT lead_id,
        min(CASE WHEN lead_status = 'created' THEN event_timestamp END) AS c,
        min(CASE WHEN lead_status = 'qualified' THEN event_timestamp END) AS q,
        min(CASE WHEN lead_status = 'opportunity' THEN event_timestamp END) AS o
      FROM leads WHERE lead_status IN ('created', 'qualified', 'opportunity') GROUP BY lead_id),
h AS (SELECT *, CASE WHEN epoch_us(q) >= epoch_us(c) THEN epoch_us(q) - epoch_us(c) END AS hq,
             CASE WHEN epoch_us(o) >= epoch_us(q) THEN epoch_us(o) - epoch_us(q) END AS ho
      FROM p WHERE c IS NOT NULL)
SELECT CAST(date_trunc('week', CAST(c AS DATE)) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS leads_created,
       CAST(count(q) AS BIGINT) AS leads_qualified, CAST(count(o) AS BIGINT) AS leads_opportunity,
       CASE WHEN count(hq) > 0 THEN ((CAST(sum(hq) AS HUGEINT) * 200 + count(hq) * 3600000000)
            // (count(hq) * 7200000000)) / 100.0 END AS avg_hours_to_qualified,
       CASE WHEN count(ho) > 0 THEN ((CAST(sum(ho) AS HUGEINT) * 200 + count(ho) * 3600000000)
            // (count(ho) * 7200000000)) / 100.0 END AS avg_hours_qualified_to_opportunity
FROM h GROUP BY 1
"""


def _lag_part(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(date_trunc('month', ed) AS DATE) AS event_month,
       CASE WHEN lag <= 1 THEN 'same_or_next_day' WHEN lag <= 30 THEN '2_to_30_days' ELSE 'over_30_days' END
         AS lag_bucket, CAST(count(*) AS BIGINT) AS rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT ed, date_diff('day', ed, CAST(loaded_at AS DATE)) AS lag
      FROM (SELECT *, {_EVENT_DATE} AS ed FROM {table}) WHERE ed IS NOT NULL)
GROUP BY 1, 2, 3"""


LANDING_LAG_PROFILE = "\nUNION ALL\n".join(_lag_part(t) for t in ("raw_web_events", "raw_lead_events", "raw_order_lines"))

SESSION_DEPTH = f"""
WITH {_CAL}, {_WEB},
s AS (SELECT date_key, session_id, count(DISTINCT event_timestamp) AS pages FROM web JOIN cal USING (date_key) GROUP BY 1, 2)
SELECT date_key, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(pages) AS BIGINT) AS page_views,
       ((CAST(sum(pages) AS HUGEINT) * 20000 + count(*)) // (count(*) * 2)) / 10000.0 AS pages_per_session,
       ((CAST(count(*) FILTER (WHERE pages = 1) AS HUGEINT) * 20000 + count(*)) // (count(*) * 2)) / 10000.0
         AS single_page_share
FROM s GROUP BY date_key
"""

CHANNEL_WOW_REVENUE = f"""
WITH {_CAL}, {_LINES},
w AS (SELECT l.channel_name, cal.year, cal.week_of_year, min(cal.full_date) AS week_start_date,
             sum(l.revenue) AS revenue
      FROM lines l JOIN cal USING (date_key) GROUP BY 1, 2, 3),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY channel_name ORDER BY year, week_of_year) AS last_week FROM w)
SELECT channel_name, year, week_of_year, week_start_date, CAST(revenue AS DECIMAL(32,2)) AS revenue,
       CAST(last_week AS DECIMAL(32,2)) AS last_week,
       CAST(coalesce(revenue - last_week, revenue) AS DECIMAL(33,2)) AS wow_difference
FROM p
"""

# Rows and revenue of every table that a full rebuild of the three layers stores.
LAKEHOUSE_REFRESH = f"""
WITH silver AS ({SILVER_REFRESH}),
sold AS (SELECT sum(revenue) AS r FROM raw_order_lines
         WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0),
bronze AS (
  SELECT table_name, rows, NULL AS revenue FROM silver WHERE table_name IN ('dim_date', 'dim_customer', 'dim_channel')
  UNION ALL SELECT 'dim_product', count(DISTINCT product_id), NULL FROM raw_products
  UNION ALL SELECT 'fact_web_events', count(*), NULL FROM raw_web_events
  UNION ALL SELECT 'fact_lead_events', count(*), NULL FROM raw_lead_events
  UNION ALL SELECT 'fact_orders', count(*), sum(revenue) FROM raw_order_lines),
marts AS (
  SELECT 'gold_daily_funnel' AS table_name, count(*) AS rows, sum(revenue) AS revenue FROM ({DAILY_FUNNEL}) d
  UNION ALL SELECT 'gold_customer_funnel', count(*), sum(total_revenue) FROM ({CUSTOMER_FUNNEL}) c
  UNION ALL SELECT 'gold_channel_performance', count(*), sum(revenue) FROM ({CHANNEL_PERFORMANCE}) h
  UNION ALL SELECT 'gold_product_sales', count(*), sum(revenue) FROM ({PRODUCT_SALES}) p)
SELECT 'bronze' AS layer, * FROM bronze
UNION ALL SELECT layer, table_name, rows, CASE WHEN table_name = 'fact_orders' THEN r END
  FROM silver, sold, (VALUES ('silver'), ('gold')) l(layer)
UNION ALL SELECT 'gold', * FROM marts
"""

CHANNEL_ATTRIBUTION = f"""
WITH {_CAL}, {_LINES},
sales AS (SELECT row_number() OVER () AS sale, customer_id, channel_name, full_date AS day, revenue
          FROM lines JOIN cal USING (date_key) WHERE order_status = 'completed'),
t AS (SELECT customer_id, session_id, channel_name, min(event_timestamp) AS at FROM raw_web_events
      WHERE customer_id IS NOT NULL AND channel_name IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL),
m AS (SELECT s.sale, s.revenue, t.channel_name, count(*) OVER (PARTITION BY s.sale) AS n,
             row_number() OVER (PARTITION BY s.sale ORDER BY t.at, t.session_id, t.channel_name) AS i
      FROM sales s JOIN t ON t.customer_id = s.customer_id AND CAST(t.at AS DATE) BETWEEN s.day - 30 AND s.day),
c AS (SELECT coalesce(channel_name, '(none)') AS channel_name, revenue AS r, 0 AS f, 0 AS l, 0.0::DOUBLE AS s FROM sales
      UNION ALL SELECT channel_name, 0, CASE WHEN i = 1 THEN revenue ELSE 0 END, CASE WHEN i = n THEN revenue ELSE 0 END,
                       revenue::DOUBLE / n FROM m
      UNION ALL SELECT '(none)', 0, revenue, revenue, revenue::DOUBLE FROM sales WHERE sale NOT IN (SELECT sale FROM m))
SELECT channel_name, CAST(sum(r) AS DECIMAL(22,2)) AS recorded_revenue, CAST(sum(f) AS DECIMAL(22,2)) AS first_touch_revenue,
       CAST(sum(l) AS DECIMAL(22,2)) AS last_touch_revenue, sum(s) AS linear_revenue FROM c GROUP BY channel_name
"""

CUSTOMER_PATH_CONVERSION = f"""
WITH {_CAL}, {_WEB}, {_LEADS}, {_LINES},
v AS (SELECT customer_id, min(full_date) AS d1 FROM web JOIN cal USING (date_key) GROUP BY 1),
l AS (SELECT v.*, (SELECT min(full_date) FROM leads JOIN cal USING (date_key)
                   WHERE leads.customer_id = v.customer_id AND lead_status = 'created' AND full_date >= d1) AS d2 FROM v),
o AS (SELECT l.*, (SELECT min(full_date) FROM leads JOIN cal USING (date_key)
                   WHERE leads.customer_id = l.customer_id AND lead_status = 'opportunity' AND full_date >= d2) AS d3 FROM l),
p AS (SELECT o.*, (SELECT min(full_date) FROM lines JOIN cal USING (date_key)
                   WHERE lines.customer_id = o.customer_id AND order_status = 'completed' AND full_date >= d3) AS d4 FROM o)
SELECT CAST(date_trunc('month', d1) AS DATE) AS first_visit_month, count(*) AS visitors, count(d2) AS with_lead,
       count(d3) AS with_opportunity, count(d4) AS with_order, avg(d4 - d1) AS avg_days_to_order FROM p GROUP BY 1
"""

# Both loads of the growing star. A fact row is added by the first load after which all its references resolve.
_STAR_FACTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CASE WHEN loaded_at < TIMESTAMP '2025-07-01' THEN 1 ELSE 2 END AS came,
        greatest(CASE WHEN loaded_at < TIMESTAMP '2025-07-01' THEN 1 ELSE 2 END, cu.load_no, ch.load_no{', pr.load_no' if lines else ''}) AS at_load,
        cal.date_key IS NOT NULL AND cu.load_no IS NOT NULL AND ch.load_no IS NOT NULL{' AND pr.load_no IS NOT NULL' if lines else ''} AS resolves
        FROM {feed} f LEFT JOIN cal USING (date_key) LEFT JOIN cu USING (customer_id) LEFT JOIN ch USING (channel_name)
        {'LEFT JOIN pr USING (product_id)' if lines else ''}"""
    for table, feed, lines in (
        ("fact_web_events", "raw_web_events", False), ("fact_lead_events", "raw_lead_events", False), ("fact_orders", "raw_order_lines", True)
    )
)
KEYED_STAR_INCREMENTS = f"""
WITH {_CAL},
cu AS (SELECT customer_id, CASE WHEN min(batch_no) <= 1 THEN 1 ELSE 2 END AS load_no FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1),
ch AS (SELECT channel_name, CASE WHEN min(batch_no) <= 1 THEN 1 ELSE 2 END AS load_no FROM raw_channels WHERE channel_name IS NOT NULL GROUP BY 1),
pr AS (SELECT product_id, CASE WHEN min(batch_no) <= 1 THEN 1 ELSE 2 END AS load_no FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1),
f AS ({_STAR_FACTS}),
loads AS (SELECT unnest([1, 2]) AS load_no),
d AS (SELECT 'dim_customer' AS table_name, load_no FROM cu UNION ALL SELECT 'dim_channel', load_no FROM ch
      UNION ALL SELECT 'dim_product', load_no FROM pr)
SELECT CAST(l.load_no AS INTEGER) AS load_no, t AS table_name, (SELECT count(*) FROM d WHERE d.table_name = t AND d.load_no = l.load_no) AS rows_added,
       0 AS rows_released, 0 AS rows_quarantined
FROM loads l, unnest(['dim_customer', 'dim_channel', 'dim_product']) u(t)
UNION ALL
SELECT l.load_no, t, (SELECT count(*) FROM f WHERE f.table_name = t AND resolves AND at_load = l.load_no),
       (SELECT count(*) FROM f WHERE f.table_name = t AND resolves AND at_load = l.load_no AND came < l.load_no),
       (SELECT count(*) FROM f WHERE f.table_name = t AND came = l.load_no AND (NOT resolves OR at_load > l.load_no))
FROM loads l, unnest(['fact_web_events', 'fact_lead_events', 'fact_orders']) u(t)
"""
