"""Reference SQL (DuckDB dialect) for the curated tables and reports.

Each constant states, in plain SQL over the raw feed tables, what one report returns.
It is an independent second implementation: the tests run it in DuckDB over the same
Parquet files and compare its rows with the Spark jobs.  ``reference_sql(name)``
prefixes a report's SQL with the curated-table CTEs it reads.
"""

from __future__ import annotations

# Trim leading and trailing Unicode white space (RE2: ASCII space class, NEL, separators).
TRIM = "regexp_replace({x}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"
# Title case: upper-case the first letter of each run of letters, lower-case the rest.
TITLE = ("coalesce(list_aggregate(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
         "lambda t: upper(t[1]) || lower(t[2:])), 'string_agg', ''), '')")


def trim(x: str) -> str:
    return TRIM.format(x=x)


def title(x: str) -> str:
    return TITLE.format(x=x)


def key(x: str) -> str:
    return f"lower({trim(x)})"


CLEAN_SALES = f"""
sales_first AS (
  SELECT * FROM txn_feed
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_name, line_no) = 1
),
sales_stage AS (
  SELECT f.txn_id,
    upper({trim('f.sku')}) AS sku,
    CASE WHEN regexp_full_match(f.sale_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
           THEN CAST(try_strptime(f.sale_date, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(f.sale_date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}')
           THEN CAST(try_strptime(f.sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
    CASE WHEN f.quantity < 0 THEN NULL ELSE CAST(f.quantity AS DOUBLE) END AS quantity,
    f.unit_price,
    f.shipping_cost,
    CASE WHEN f.delivery_days < 0 OR f.delivery_days >= 999 THEN NULL
         ELSE CAST(f.delivery_days AS DOUBLE) END AS delivery_days,
    {title(trim("coalesce(f.ship_status, 'Sin_Informacion')"))} AS ship_status,
    CASE WHEN f.city IS NULL OR ci.variant IS NOT NULL THEN NULL
         WHEN cc.canonical IS NOT NULL THEN cc.canonical
         ELSE {title(key('f.city'))} END AS city,
    f.channel,
    coalesce(f.quantity < 0, false) AS quantity_imputed,
    f.shipping_cost IS NULL AS shipping_cost_imputed,
    coalesce(f.delivery_days < 0 OR f.delivery_days >= 999, false) AS delivery_days_imputed,
    (f.city IS NOT NULL AND ci.variant IS NOT NULL) AS city_invalid
  FROM sales_first f
  LEFT JOIN (SELECT variant, canonical FROM label_map WHERE domain = 'city') cc ON cc.variant = {key('f.city')}
  LEFT JOIN (SELECT variant FROM label_map WHERE domain = 'city_invalid') ci ON ci.variant = {key('f.city')}
),
sales_ship_g AS (SELECT channel, median(shipping_cost) AS m FROM sales_stage
                 WHERE channel IS NOT NULL GROUP BY channel),
sales_days_g AS (SELECT city, median(delivery_days) AS m FROM sales_stage
                 WHERE city IS NOT NULL GROUP BY city),
sales_fill1 AS (
  SELECT s.*, coalesce(s.shipping_cost, g1.m) AS ship1, coalesce(s.delivery_days, g2.m) AS days1
  FROM sales_stage s LEFT JOIN sales_ship_g g1 ON g1.channel = s.channel
  LEFT JOIN sales_days_g g2 ON g2.city = s.city
),
sales_stats AS (
  SELECT (SELECT median(quantity) FROM sales_stage) AS qty_m, median(ship1) AS ship_m,
         median(days1) AS days_m, max(sale_date) AS latest FROM sales_fill1
),
sales_filled AS (
  SELECT f.txn_id, f.sku, f.sale_date, f.channel, f.city, f.ship_status, f.unit_price,
    coalesce(f.quantity, st.qty_m) AS quantity,
    coalesce(f.ship1, st.ship_m) AS shipping_cost,
    coalesce(f.days1, st.days_m) AS delivery_days,
    f.quantity_imputed, f.shipping_cost_imputed, f.delivery_days_imputed, f.city_invalid, st.latest
  FROM sales_fill1 f CROSS JOIN sales_stats st
),
sales AS (
  SELECT txn_id, sku, sale_date, CAST(year(sale_date) AS INTEGER) AS sale_year,
    strftime(sale_date, '%Y-%m') AS sale_month,
    CAST(year(sale_date) AS VARCHAR) || 'Q' || CAST(quarter(sale_date) AS VARCHAR) AS sale_quarter,
    quantity, unit_price, shipping_cost, delivery_days, ship_status, city, channel,
    quantity_imputed, shipping_cost_imputed, delivery_days_imputed, city_invalid,
    quantity * unit_price AS gross_revenue,
    quantity * unit_price - shipping_cost AS net_revenue,
    CASE WHEN quantity * unit_price > 0 THEN shipping_cost / (quantity * unit_price) * 100 END AS shipping_pct,
    delivery_days > 15 AS is_late,
    delivery_days - 15 AS sla_gap,
    CAST(latest - sale_date AS INTEGER) AS sale_age_days,
    NOT (quantity_imputed OR shipping_cost_imputed OR delivery_days_imputed OR city_invalid) AS reliable
  FROM sales_filled
)"""

LEAD_RUNS = "regexp_extract_all(s.lead_time, '\\d+')"

CLEAN_INVENTORY = f"""
inv_first AS (
  SELECT * REPLACE (upper({trim('sku')}) AS sku) FROM stock_feed
  QUALIFY row_number() OVER (PARTITION BY upper({trim('sku')}) ORDER BY file_name, line_no) = 1
),
inv_stage AS (
  SELECT s.sku,
    CASE WHEN s.category IS NULL OR ci.variant IS NOT NULL THEN NULL
         WHEN cc.canonical IS NOT NULL THEN cc.canonical
         ELSE {title(key('s.category'))} END AS category,
    CASE WHEN s.warehouse IS NULL THEN NULL WHEN wc.canonical IS NOT NULL THEN wc.canonical
         ELSE {trim('s.warehouse')} END AS warehouse,
    (s.stock < 0 OR s.stock IS NULL) AS stock_imputed,
    CASE WHEN s.stock < 0 THEN NULL ELSE s.stock END AS stock,
    s.unit_cost, s.reorder_point, s.lead_time AS lead_time_text,
    CASE WHEN s.lead_time IS NULL THEN NULL
         WHEN contains(lower(s.lead_time), 'inmediato') THEN 0.0
         WHEN len({LEAD_RUNS}) >= 2
           THEN (CAST({LEAD_RUNS}[1] AS DOUBLE) + CAST({LEAD_RUNS}[2] AS DOUBLE)) / 2
         WHEN len({LEAD_RUNS}) = 1 THEN CAST({LEAD_RUNS}[1] AS DOUBLE) END AS lead_time_days,
    CASE WHEN regexp_full_match(s.last_review, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}')
           THEN CAST(try_strptime(s.last_review, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(s.last_review, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
           THEN CAST(try_strptime(s.last_review, '%d/%m/%Y') AS DATE) END AS last_review
  FROM inv_first s
  LEFT JOIN (SELECT variant, canonical FROM label_map WHERE domain = 'category') cc ON cc.variant = {key('s.category')}
  LEFT JOIN (SELECT variant FROM label_map WHERE domain = 'category_invalid') ci ON ci.variant = {key('s.category')}
  LEFT JOIN (SELECT variant, canonical FROM label_map WHERE domain = 'warehouse') wc ON wc.variant = {key('s.warehouse')}
),
inv_mode AS (
  SELECT category AS m FROM inv_stage WHERE category IS NOT NULL
  GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
),
inv_cat AS (
  SELECT s.* REPLACE (coalesce(s.category, (SELECT m FROM inv_mode)) AS category),
         s.category IS NULL AS category_imputed
  FROM inv_stage s
),
inv_groups AS (
  SELECT category, median(stock) AS stock_m, median(lead_time_days) AS lead_m,
         quantile_cont(unit_cost, 0.25) AS q1, quantile_cont(unit_cost, 0.75) AS q3
  FROM inv_cat WHERE category IS NOT NULL GROUP BY category
),
inv_fill1 AS (
  SELECT c.*, coalesce(c.stock, g.stock_m) AS stock1, coalesce(c.lead_time_days, g.lead_m) AS lead1,
         greatest(0.01, g.q1 - 1.5 * (g.q3 - g.q1)) AS lo, g.q3 + 1.5 * (g.q3 - g.q1) AS hi
  FROM inv_cat c LEFT JOIN inv_groups g ON g.category = c.category
),
inv_stats AS (SELECT median(stock1) AS stock_m, median(lead1) AS lead_m, max(last_review) AS latest FROM inv_fill1),
inv_filled AS (
  SELECT f.sku, f.category, f.warehouse, f.reorder_point, f.lead_time_text, f.last_review,
    coalesce(f.stock1, st.stock_m) AS stock,
    coalesce(f.lead1, st.lead_m) AS lead_time_days,
    CASE WHEN f.unit_cost < f.lo THEN f.lo WHEN f.unit_cost > f.hi THEN f.hi ELSE f.unit_cost END AS unit_cost,
    coalesce(f.unit_cost < f.lo OR f.unit_cost > f.hi, false) AS unit_cost_clipped,
    f.stock_imputed, f.lead_time_days IS NULL AS lead_time_imputed, f.category_imputed, st.latest
  FROM inv_fill1 f CROSS JOIN inv_stats st
),
inventory AS (
  SELECT sku, category, warehouse, stock, unit_cost, reorder_point, lead_time_text, lead_time_days,
    last_review, CAST(latest - last_review AS INTEGER) AS review_age_days,
    stock * unit_cost AS stock_value,
    CASE WHEN reorder_point > 0 THEN stock / reorder_point END AS reorder_ratio,
    coalesce(CASE WHEN reorder_point > 0 THEN stock / reorder_point END >= 2, false) AS high_availability,
    stock_imputed, unit_cost_clipped, lead_time_imputed, category_imputed,
    NOT (stock_imputed OR unit_cost_clipped OR lead_time_imputed OR category_imputed) AS reliable
  FROM inv_filled
)"""

CLEAN_FEEDBACK = f"""
fb_first AS (
  SELECT * FROM feedback_feed
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY file_name, line_no) = 1
),
fb_stage AS (
  SELECT f.feedback_id, f.txn_id,
    CASE WHEN f.product_rating BETWEEN 1 AND 5 THEN CAST(f.product_rating AS DOUBLE) END AS product_rating,
    f.logistics_rating, f.nps,
    CASE WHEN f.customer_age > 100 THEN NULL ELSE CAST(f.customer_age AS DOUBLE) END AS customer_age,
    CASE WHEN f.recommends IS NULL THEN 'Sin_Respuesta' ELSE coalesce(rc.canonical, 'Sin_Respuesta') END AS recommends,
    coalesce(substr({key('f.ticket_open')}, 1, 1) IN ('s', '1'), false) AS ticket_open,
    CASE WHEN f.comment_text IS NULL OR ph.variant IS NOT NULL THEN 'Sin_Comentario'
         ELSE {trim('f.comment_text')} END AS comment_text,
    NOT coalesce(f.product_rating BETWEEN 1 AND 5, false) AS product_rating_imputed,
    coalesce(f.customer_age > 100, false) AS customer_age_imputed
  FROM fb_first f
  LEFT JOIN (SELECT variant, canonical FROM label_map WHERE domain = 'recommends') rc ON rc.variant = {key('f.recommends')}
  LEFT JOIN (SELECT variant FROM label_map WHERE domain = 'comment_placeholder') ph ON ph.variant = {key('f.comment_text')}
),
fb_stats AS (SELECT median(product_rating) AS pr_m, median(customer_age) AS age_m FROM fb_stage),
feedback AS (
  SELECT feedback_id, txn_id,
    coalesce(product_rating, pr_m) AS product_rating, logistics_rating, nps,
    coalesce(customer_age, age_m) AS customer_age, recommends, ticket_open, comment_text,
    product_rating_imputed, customer_age_imputed,
    CASE WHEN nps >= 50 THEN 'Promotor' WHEN nps >= 0 THEN 'Pasivo' ELSE 'Detractor' END AS nps_segment,
    (coalesce(coalesce(product_rating, pr_m), 0) + coalesce(logistics_rating, 0))
      / nullif(CAST(coalesce(product_rating, pr_m) IS NOT NULL AS INTEGER)
               + CAST(logistics_rating IS NOT NULL AS INTEGER), 0) AS mean_rating,
    NOT (product_rating_imputed OR customer_age_imputed) AS reliable
  FROM fb_stage CROSS JOIN fb_stats
)"""

MASTER = """
fb_counts AS (SELECT txn_id, recommends, count(*) AS c FROM feedback WHERE txn_id IS NOT NULL GROUP BY 1, 2),
fb_mode AS (
  SELECT txn_id, recommends FROM fb_counts
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY c DESC, recommends) = 1
),
fb_sale AS (
  SELECT a.*, m.recommends,
    CASE WHEN a.nps >= 50 THEN 'Promotor' WHEN a.nps >= 0 THEN 'Pasivo' ELSE 'Detractor' END AS nps_segment
  FROM (SELECT txn_id, avg(product_rating) AS product_rating, avg(logistics_rating) AS logistics_rating,
               avg(mean_rating) AS mean_rating, avg(nps) AS nps, bool_or(ticket_open) AS ticket_open
        FROM feedback WHERE txn_id IS NOT NULL GROUP BY txn_id) a
  JOIN fb_mode m ON m.txn_id = a.txn_id
),
joined AS (
  SELECT s.*, i.category, i.warehouse, i.unit_cost AS known_cost, i.review_age_days, i.reorder_ratio,
    i.reliable AS inventory_reliable, i.sku IS NULL AS is_orphan,
    f.product_rating, f.logistics_rating, f.nps, f.nps_segment, f.ticket_open, f.recommends,
    f.mean_rating IS NOT NULL AS has_feedback
  FROM sales s LEFT JOIN inventory i ON i.sku = s.sku LEFT JOIN fb_sale f ON f.txn_id = s.txn_id
),
margin_m AS (
  SELECT median(100 * (unit_price - known_cost) / unit_price) AS m FROM joined
  WHERE known_cost IS NOT NULL AND unit_price > 0
),
cat_tickets AS (
  SELECT category, avg(CAST(coalesce(ticket_open, false) AS INTEGER)) AS category_ticket_rate
  FROM joined WHERE category IS NOT NULL GROUP BY category
),
costed AS (
  SELECT j.*, coalesce(j.known_cost, j.unit_price * (1 - mm.m / 100)) AS unit_cost,
         j.known_cost IS NULL AS unit_cost_imputed, ct.category_ticket_rate
  FROM joined j CROSS JOIN margin_m mm LEFT JOIN cat_tickets ct ON ct.category = j.category
),
master AS (
  SELECT txn_id, sku, sale_month, channel, city, warehouse, category, quantity, unit_price, gross_revenue,
    delivery_days, is_late, sla_gap, unit_cost, unit_cost_imputed, unit_price - unit_cost AS unit_margin,
    CASE WHEN unit_price > 0 THEN 100 * (unit_price - unit_cost) / unit_price END AS margin_pct,
    (unit_price - unit_cost) * quantity AS margin, is_orphan,
    CASE WHEN is_orphan THEN gross_revenue ELSE 0.0 END AS revenue_at_risk,
    has_feedback, product_rating, logistics_rating, nps, nps_segment, ticket_open, recommends,
    review_age_days, reorder_ratio, category_ticket_rate, reliable AS sale_reliable, inventory_reliable
  FROM costed
)"""

CTES = {"sales": CLEAN_SALES, "inventory": CLEAN_INVENTORY, "feedback": CLEAN_FEEDBACK, "master": MASTER}
NEEDS = {"sales": [], "inventory": [], "feedback": [], "master": ["sales", "inventory", "feedback"]}

# Report SQL over the curated tables (named sales, inventory, feedback, master).
REPORTS = {
    "curate_sales": ("sales", "SELECT * FROM sales"),
    "curate_inventory": ("inventory", "SELECT * FROM inventory"),
    "curate_feedback": ("feedback", "SELECT * FROM feedback"),
    "build_master": ("master", "SELECT * FROM master"),
    "sales_kpis": ("sales", """
SELECT count(*) AS sales, sum(gross_revenue) AS gross_revenue, median(delivery_days) AS median_delivery_days,
  count(*) FILTER (WHERE is_late) AS late_sales, count(*) FILTER (WHERE is_late) / count(*) AS late_rate,
  count(*) FILTER (WHERE ship_status = 'Sin_Informacion') AS unknown_status,
  count(*) FILTER (WHERE ship_status = 'Sin_Informacion') / count(*) AS unknown_status_rate
FROM sales"""),
    "late_by_city": ("sales", """
SELECT city, sales, late_rate, median_delivery_days,
  CAST(row_number() OVER (ORDER BY late_rate DESC, city) AS INTEGER) AS rank
FROM (SELECT city, count(*) AS sales, count(*) FILTER (WHERE is_late) / count(*) AS late_rate,
             median(delivery_days) AS median_delivery_days
      FROM sales WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 5)"""),
    "status_counts": ("sales", "SELECT ship_status, count(*) AS sales FROM sales GROUP BY ship_status"),
    "monthly_revenue": ("sales", """
SELECT sale_month, sum(gross_revenue) AS gross_revenue, count(*) AS sales
FROM sales WHERE sale_month IS NOT NULL GROUP BY sale_month"""),
    # Per sale month: reliable (unrepaired) sales, their share and the count of each repair flag.
    "reliable_by_month": ("sales", """
SELECT sale_month, count(*) AS sales, count(*) FILTER (WHERE reliable) AS reliable_sales,
  count(*) FILTER (WHERE reliable) / count(*) AS reliable_share,
  count(*) FILTER (WHERE quantity_imputed) AS quantity_imputed,
  count(*) FILTER (WHERE shipping_cost_imputed) AS shipping_cost_imputed,
  count(*) FILTER (WHERE delivery_days_imputed) AS delivery_days_imputed,
  count(*) FILTER (WHERE city_invalid) AS city_invalid
FROM sales WHERE sale_month IS NOT NULL GROUP BY sale_month"""),
    "revenue_by_channel": ("sales", """
WITH c AS (SELECT channel, count(*) AS sales, sum(gross_revenue) AS gross_revenue,
                  median(shipping_pct) AS median_shipping_pct FROM sales GROUP BY channel)
SELECT channel, sales, gross_revenue, median_shipping_pct, gross_revenue / sum(gross_revenue) OVER () AS revenue_share,
  row_number() OVER (ORDER BY gross_revenue DESC, channel) = 1 AS top_earner,
  row_number() OVER (ORDER BY median_shipping_pct DESC NULLS LAST, channel) = 1 AS costliest_shipping
FROM c"""),
    "inventory_kpis": ("inventory", """
SELECT count(*) AS skus, sum(stock_value) AS total_stock_value,
  avg(CAST(high_availability AS INTEGER)) AS high_availability_rate, avg(CAST(reliable AS INTEGER)) AS reliable_rate,
  (SELECT warehouse FROM inventory WHERE warehouse IS NOT NULL GROUP BY warehouse
   HAVING avg(review_age_days) IS NOT NULL ORDER BY avg(review_age_days) DESC, warehouse LIMIT 1) AS stalest_warehouse
FROM inventory"""),
    "stock_by_category": ("inventory", """
WITH c AS (SELECT category, sum(stock) AS total_stock, avg(reorder_ratio) AS mean_reorder_ratio,
                  sum(stock_value) AS total_stock_value, count(DISTINCT sku) AS skus,
                  avg(CAST(high_availability AS INTEGER)) AS high_availability_rate
           FROM inventory WHERE category IS NOT NULL GROUP BY category)
SELECT *, CAST(row_number() OVER (ORDER BY total_stock DESC, category) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY mean_reorder_ratio DESC NULLS LAST, category) = 1 AS highest_ratio FROM c"""),
    "warehouse_staleness": ("inventory", """
WITH w AS (SELECT warehouse, avg(review_age_days) AS mean_review_age_days, sum(stock_value) AS total_stock_value,
                  count(DISTINCT sku) AS skus FROM inventory WHERE warehouse IS NOT NULL GROUP BY warehouse)
SELECT warehouse, mean_review_age_days, total_stock_value, skus,
  total_stock_value / sum(total_stock_value) OVER () AS value_share,
  CAST(row_number() OVER (ORDER BY mean_review_age_days DESC NULLS LAST, warehouse) AS INTEGER) AS rank FROM w"""),
    "cost_distribution": ("inventory", """
WITH c AS (SELECT category, count(*) AS skus, min(unit_cost) AS min, quantile_cont(unit_cost, 0.25) AS p25,
                  quantile_cont(unit_cost, 0.5) AS median, quantile_cont(unit_cost, 0.75) AS p75, max(unit_cost) AS max
           FROM inventory WHERE category IS NOT NULL GROUP BY category)
SELECT *, row_number() OVER (ORDER BY median DESC NULLS LAST, category) = 1 AS highest_median FROM c"""),
    "feedback_kpis": ("master", """
SELECT count(*) AS opinions, avg(nps) AS mean_nps,
  avg(CAST(nps_segment = 'Detractor' AS INTEGER)) AS detractor_rate, avg(CAST(ticket_open AS INTEGER)) AS ticket_rate,
  avg(CAST(recommends = 'Sin_Respuesta' AS INTEGER)) AS no_answer_rate,
  count(*) / (SELECT count(*) FROM sales) AS coverage
FROM feedback"""),
    "nps_segment_counts": ("feedback", """
SELECT nps_segment, count(*) AS opinions,
  CAST(CASE nps_segment WHEN 'Promotor' THEN 1 WHEN 'Pasivo' THEN 2 WHEN 'Detractor' THEN 3 END AS INTEGER) AS position
FROM feedback GROUP BY nps_segment"""),
    "rating_gap": ("feedback", """
SELECT avg(product_rating) AS mean_product_rating, avg(logistics_rating) AS mean_logistics_rating,
  abs(avg(product_rating) - avg(logistics_rating)) AS gap,
  CASE WHEN avg(logistics_rating) < avg(product_rating) THEN 'logistics' ELSE 'product' END AS worse
FROM feedback"""),
    "recommendation_counts": ("feedback", """
SELECT recommends, count(*) AS opinions, count(*) / sum(count(*)) OVER () AS share FROM feedback GROUP BY recommends"""),
    "tickets_by_segment": ("feedback", """
WITH s AS (SELECT nps_segment, count(*) AS opinions, count(*) FILTER (WHERE ticket_open) AS tickets,
                  count(*) FILTER (WHERE ticket_open) / count(*) AS ticket_rate FROM feedback GROUP BY nps_segment)
SELECT *, (SELECT CASE WHEN p.ticket_rate > 0 THEN d.ticket_rate / p.ticket_rate END
           FROM s d, s p WHERE d.nps_segment = 'Detractor' AND p.nps_segment = 'Promotor') AS detractor_promoter_ratio
FROM s"""),
    "loss_summary": ("master", """
SELECT count(*) FILTER (WHERE margin < 0) AS loss_sales,
  count(DISTINCT CASE WHEN margin < 0 THEN sku END) AS loss_skus,
  coalesce(sum(margin) FILTER (WHERE margin < 0), 0) AS total_loss,
  coalesce(count(*) FILTER (WHERE margin < 0 AND channel = 'Online') / nullif(count(*) FILTER (WHERE margin < 0), 0), 0)
    AS online_share_loss,
  count(*) FILTER (WHERE channel = 'Online') / count(*) AS online_share_all,
  coalesce(count(*) FILTER (WHERE margin < 0 AND channel = 'Online') / nullif(count(*) FILTER (WHERE margin < 0), 0), 0)
    > 1.3 * (count(*) FILTER (WHERE channel = 'Online') / count(*)) AS concentrated
FROM master"""),
    "loss_by_channel": ("master", """
SELECT channel, loss, loss_sales, CAST(row_number() OVER (ORDER BY loss, channel) AS INTEGER) AS rank
FROM (SELECT channel, sum(margin) AS loss, count(*) AS loss_sales FROM master WHERE margin < 0 GROUP BY channel)"""),
    "top_loss_skus": ("master", """
SELECT sku, loss, loss_sales, CAST(row_number() OVER (ORDER BY loss, sku) AS INTEGER) AS rank
FROM (SELECT sku, sum(margin) AS loss, count(*) AS loss_sales FROM master WHERE margin < 0 AND sku IS NOT NULL
      GROUP BY sku) QUALIFY rank <= 15"""),
    "top_loss_categories": ("master", """
SELECT category, loss, loss_sales, CAST(row_number() OVER (ORDER BY loss, category) AS INTEGER) AS rank
FROM (SELECT category, sum(margin) AS loss, count(*) AS loss_sales FROM master
      WHERE margin < 0 AND category IS NOT NULL GROUP BY category) QUALIFY rank <= 10"""),
    "thinnest_margins": ("master", """
SELECT category, mean_margin_pct, sales,
  CAST(row_number() OVER (ORDER BY mean_margin_pct, category) AS INTEGER) AS rank
FROM (SELECT category, avg(margin_pct) AS mean_margin_pct, count(*) AS sales FROM master
      WHERE NOT is_orphan AND category IS NOT NULL AND margin_pct IS NOT NULL GROUP BY category) QUALIFY rank <= 12"""),
    "late_by_warehouse": ("master", """
SELECT warehouse, sales, late_rate, CAST(row_number() OVER (ORDER BY late_rate DESC, warehouse) AS INTEGER) AS rank
FROM (SELECT warehouse, count(*) AS sales, count(*) FILTER (WHERE is_late) / count(*) AS late_rate
      FROM master WHERE has_feedback AND warehouse IS NOT NULL GROUP BY warehouse)"""),
    "zone_correlation": ("master", """
WITH z AS (SELECT city || ' · ' || warehouse AS zone, delivery_days AS x, nps AS y FROM master
           WHERE has_feedback AND delivery_days IS NOT NULL AND nps IS NOT NULL
             AND city IS NOT NULL AND warehouse IS NOT NULL),
s AS (SELECT zone, count(*) AS n, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) AS r,
             count(DISTINCT x) AS dx, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM z GROUP BY zone)
SELECT zone, n, r, CAST(row_number() OVER (ORDER BY r, zone) AS INTEGER) AS rank
FROM s WHERE n >= 8 AND dx > 1 AND sxx > 0 AND syy > 0"""),
    "worst_nps_zones": ("master", """
WITH z AS (SELECT city || ' · ' || warehouse AS zone, * FROM master
           WHERE has_feedback AND delivery_days IS NOT NULL AND nps IS NOT NULL
             AND city IS NOT NULL AND warehouse IS NOT NULL)
SELECT zone, n, median_delivery_days, mean_nps, late_rate,
  CAST(row_number() OVER (ORDER BY mean_nps, zone) AS INTEGER) AS rank
FROM (SELECT zone, count(*) AS n, median(delivery_days) AS median_delivery_days, avg(nps) AS mean_nps,
             count(*) FILTER (WHERE is_late) / count(*) AS late_rate FROM z GROUP BY zone HAVING count(*) >= 8)
QUALIFY rank <= 8"""),
    "risk_summary": ("master", """
SELECT count(*) AS sales, coalesce(sum(gross_revenue), 0) AS total_revenue,
  coalesce(sum(revenue_at_risk), 0) AS revenue_at_risk,
  coalesce(sum(gross_revenue), 0) - coalesce(sum(revenue_at_risk), 0) AS backed_revenue,
  CASE WHEN coalesce(sum(gross_revenue), 0) = 0 THEN 0 ELSE sum(revenue_at_risk) / sum(gross_revenue) END AS at_risk_share,
  count(*) FILTER (WHERE is_orphan) AS orphans, count(*) FILTER (WHERE is_orphan) / count(*) AS orphan_rate
FROM master"""),
    "risk_by_channel": ("master", """
WITH c AS (SELECT channel, coalesce(sum(gross_revenue) FILTER (WHERE NOT is_orphan), 0) AS backed_revenue,
                  sum(revenue_at_risk) AS revenue_at_risk FROM master GROUP BY channel)
SELECT *, row_number() OVER (ORDER BY revenue_at_risk DESC, channel) = 1 AS most_at_risk FROM c"""),
    "risk_by_month": ("master", """
SELECT sale_month, sum(revenue_at_risk) AS revenue_at_risk, sum(gross_revenue) AS total_revenue,
  CASE WHEN sum(gross_revenue) > 0 THEN sum(revenue_at_risk) / sum(gross_revenue) ELSE 0 END AS at_risk_share
FROM master WHERE sale_month IS NOT NULL GROUP BY sale_month"""),
    "orphan_rate_by_channel": ("master", """
SELECT channel, sales, orphans, orphan_rate,
  CAST(row_number() OVER (ORDER BY orphan_rate DESC, channel) AS INTEGER) AS rank
FROM (SELECT channel, count(*) AS sales, count(*) FILTER (WHERE is_orphan) AS orphans,
             count(*) FILTER (WHERE is_orphan) / count(*) AS orphan_rate FROM master GROUP BY channel)"""),
    "stock_nps_quadrant": ("master", """
WITH c AS (SELECT category, count(*) AS sales, avg(reorder_ratio) AS mean_reorder_ratio, avg(nps) AS mean_nps,
                  avg(margin_pct) AS mean_margin_pct FROM master
           WHERE NOT is_orphan AND category IS NOT NULL GROUP BY category),
m AS (SELECT median(mean_reorder_ratio) AS rm, median(mean_nps) AS nm FROM c)
SELECT c.*, coalesce(c.mean_reorder_ratio >= m.rm AND c.mean_nps < m.nm, false) AS paradox FROM c, m"""),
    "stalest_warehouse": ("master", """
WITH w AS (SELECT warehouse, avg(review_age_days) AS mean_review_age_days,
                  count(*) FILTER (WHERE has_feedback AND ticket_open)
                    / nullif(count(*) FILTER (WHERE has_feedback), 0) AS ticket_rate
           FROM master WHERE warehouse IS NOT NULL GROUP BY warehouse)
SELECT warehouse, mean_review_age_days, ticket_rate,
  CAST(row_number() OVER (ORDER BY mean_review_age_days DESC, ticket_rate DESC, warehouse) AS INTEGER) AS rank
FROM w WHERE mean_review_age_days IS NOT NULL AND ticket_rate IS NOT NULL"""),
    "warehouse_risk_index": ("master", """
WITH w AS (SELECT warehouse, count(*) AS sales, avg(review_age_days) AS mean_review_age_days,
                  count(*) FILTER (WHERE has_feedback AND ticket_open)
                    / nullif(count(*) FILTER (WHERE has_feedback), 0) AS ticket_rate
           FROM master WHERE warehouse IS NOT NULL GROUP BY warehouse),
k AS (SELECT * FROM w WHERE mean_review_age_days IS NOT NULL AND ticket_rate IS NOT NULL),
r AS (SELECT *, CASE WHEN max(mean_review_age_days) OVER () = 0 THEN ticket_rate
                     ELSE mean_review_age_days / max(mean_review_age_days) OVER () + ticket_rate END AS risk_index FROM k)
SELECT warehouse, sales, mean_review_age_days, ticket_rate, risk_index,
  CAST(row_number() OVER (ORDER BY risk_index DESC, warehouse) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY risk_index DESC, warehouse) = 1 AS priority
FROM r QUALIFY rank <= 5"""),
    "facet_values": ("master", """
WITH v AS (SELECT DISTINCT 'channel' AS dimension, channel AS value FROM master
           UNION SELECT 'city', city FROM master UNION SELECT 'warehouse', warehouse FROM master
           UNION SELECT 'category', category FROM master UNION SELECT 'nps_segment', nps_segment FROM master)
SELECT dimension, value,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL"""),
    "filter_master": ("master", """
SELECT txn_id, coalesce(channel, '(Sin dato)') AS channel, coalesce(city, '(Sin dato)') AS city,
  coalesce(warehouse, '(Sin dato)') AS warehouse, coalesce(category, '(Sin dato)') AS category,
  is_orphan, gross_revenue, margin FROM master"""),
}


# --- profiles of the raw feeds ------------------------------------------------------
# (dataset, feed table, key, data columns, string columns, numeric columns left out of
# the outlier profile, synonym domain per string column)
FEED_PROFILES = [
    ("sales", "txn_feed", "txn_id",
     ["txn_id", "sku", "sale_date", "quantity", "unit_price", "shipping_cost", "delivery_days",
      "ship_status", "city", "channel"],
     ["txn_id", "sku", "sale_date", "ship_status", "city", "channel"], [], {"city": "city"}),
    ("inventory", "stock_feed", "sku",
     ["sku", "category", "stock", "unit_cost", "reorder_point", "lead_time", "warehouse", "last_review"],
     ["sku", "category", "lead_time", "warehouse", "last_review"], [],
     {"category": "category", "warehouse": "warehouse"}),
    ("feedback", "feedback_feed", "feedback_id",
     ["feedback_id", "txn_id", "product_rating", "logistics_rating", "nps", "customer_age", "recommends",
      "ticket_open", "comment_text"],
     ["feedback_id", "txn_id", "recommends", "ticket_open", "comment_text"], ["nps"], {}),
]


def _round2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,12)), 2) AS DOUBLE)"


def _numeric(cols, strings):
    return [c for c in cols if c not in strings]


def _null_sql(ds, table, cols):
    return " UNION ALL ".join(
        f"SELECT '{ds}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"{_round2(f'100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)')} AS null_pct FROM {table}"
        for c in cols)


def _dup_sql(ds, table, key, cols):
    distinct = f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {table}))"
    keys = f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}))"
    return (f"SELECT '{ds}' AS dataset, count(*) AS rows, count(*) - {distinct} AS duplicate_rows, "
            f"count(*) - {keys} AS duplicate_keys, "
            f"100.0 * greatest(count(*) - {distinct}, count(*) - {keys}) / count(*) AS duplicate_pct FROM {table}")


def _consistency_sql(ds, table, strings, synonyms):
    parts = []
    for c in strings:
        if c in synonyms:
            norm = f"coalesce(syn.canonical, {key(c)})"
            join = (f" LEFT JOIN (SELECT variant, canonical FROM label_map WHERE domain = '{synonyms[c]}' "
                    f"AND canonical IS NOT NULL) syn ON syn.variant = {key(c)}")
        else:
            norm, join = key(c), ""
        parts.append(
            f"SELECT '{ds}' AS dataset, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
            f"count(DISTINCT CASE WHEN {c} IS NOT NULL THEN {norm} END) AS normalised_values FROM {table}{join}")
    body = " UNION ALL ".join(parts)
    return (f"SELECT dataset, column_name, distinct_values, normalised_values, "
            f"distinct_values - normalised_values AS collapsed, "
            f"{_round2('100.0 * (distinct_values - normalised_values) / distinct_values')} AS inconsistency_pct "
            f"FROM ({body}) WHERE distinct_values > 0")


def _outlier_sql(ds, table, numerics):
    parts = []
    for c in numerics:
        lo, hi = "q.p25 - 1.5 * (q.p75 - q.p25)", "q.p75 + 1.5 * (q.p75 - q.p25)"
        parts.append(
            f"SELECT '{ds}' AS dataset, '{c}' AS column_name, q.p25, q.p75, "
            f"(SELECT count(*) FROM {table} WHERE {c} < {lo} OR {c} > {hi}) AS outliers, "
            f"(SELECT count({c}) FROM {table}) AS nn "
            f"FROM (SELECT quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.75) AS p75 FROM {table}) q")
    body = " UNION ALL ".join(parts)
    return (f"SELECT dataset, column_name, p25, p75, p25 - 1.5 * (p75 - p25) AS lower_fence, "
            f"p75 + 1.5 * (p75 - p25) AS upper_fence, outliers, {_round2('100.0 * outliers / nn')} AS outlier_pct "
            f"FROM ({body}) WHERE nn > 0 AND p75 <> p25")


SALES_RULES_BODY = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
  count(*) FILTER (WHERE unit_price <= 0) AS nonpositive_price,
  count(*) FILTER (WHERE shipping_cost < 0) AS negative_shipping,
  count(*) FILTER (WHERE delivery_days < 0) AS negative_days,
  count(*) FILTER (WHERE delivery_days >= 999) AS sentinel_days,
  count(*) FILTER (WHERE ci.variant IS NOT NULL) AS channel_as_city,
  count(DISTINCT t.city) AS distinct_cities,
  count(*) FILTER (WHERE quantity < 0 OR unit_price <= 0 OR shipping_cost < 0 OR delivery_days < 0
                     OR delivery_days >= 999 OR ci.variant IS NOT NULL) AS rows_breaking,
  100.0 * count(*) FILTER (WHERE quantity < 0 OR unit_price <= 0 OR shipping_cost < 0 OR delivery_days < 0
                     OR delivery_days >= 999 OR ci.variant IS NOT NULL) / count(*) AS pct_breaking
FROM txn_feed t
LEFT JOIN (SELECT variant FROM label_map WHERE domain = 'city_invalid') ci ON ci.variant = {key('t.city')}"""

INVENTORY_RULES_BODY = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE stock < 0) AS negative_stock,
  count(*) FILTER (WHERE unit_cost <= 0) AS nonpositive_cost,
  count(*) FILTER (WHERE unit_cost >= 850000) AS extreme_cost,
  count(*) FILTER (WHERE {trim('category')} = '???') AS invalid_category,
  count(*) FILTER (WHERE stock < 0 OR unit_cost <= 0 OR unit_cost >= 850000 OR {trim('category')} = '???')
    AS rows_breaking,
  100.0 * count(*) FILTER (WHERE stock < 0 OR unit_cost <= 0 OR unit_cost >= 850000
                             OR {trim('category')} = '???') / count(*) AS pct_breaking
FROM stock_feed"""

_RATING_BAD = ("(NOT coalesce(product_rating BETWEEN 1 AND 5, false) "
               "OR NOT coalesce(logistics_rating BETWEEN 1 AND 5, false))")
FEEDBACK_RULES_BODY = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE {_RATING_BAD}) AS rating_out_of_range,
  count(*) FILTER (WHERE customer_age > 100) AS age_over_100,
  count(*) FILTER (WHERE {_RATING_BAD} OR customer_age > 100) AS rows_breaking,
  100.0 * count(*) FILTER (WHERE {_RATING_BAD} OR customer_age > 100) / count(*) AS pct_breaking
FROM feedback_feed"""

RULE_BODIES = {"sales": SALES_RULES_BODY, "inventory": INVENTORY_RULES_BODY, "feedback": FEEDBACK_RULES_BODY}


def _health_sql():
    parts = []
    for ds, table, key_col, cols, strings, excluded, synonyms in FEED_PROFILES:
        numerics = [c for c in _numeric(cols, strings) if c not in excluded]
        parts.append(f"""
SELECT '{ds}' AS dataset, d.rows,
  100 - (SELECT avg(null_pct) FROM ({_null_sql(ds, table, cols)})) AS c,
  greatest(0, 100 - 2 * d.duplicate_pct) AS u,
  100 - coalesce((SELECT avg(inconsistency_pct) FROM ({_consistency_sql(ds, table, strings, synonyms)})), 0) AS k,
  greatest(0, 100 - 0.4 * coalesce((SELECT avg(outlier_pct) FROM ({_outlier_sql(ds, table, numerics)})), 0)
              - 1.8 * (SELECT pct_breaking FROM ({RULE_BODIES[ds]}))) AS v,
  {len(cols)} AS columns
FROM ({_dup_sql(ds, table, key_col, cols)}) d""")
    body = " UNION ALL ".join(parts)
    h = "(0.40 * c + 0.25 * u + 0.20 * k + 0.15 * v)"
    return f"""
SELECT dataset, {_round2(h)} AS health_score, {_round2('c')} AS completeness, {_round2('u')} AS uniqueness,
  {_round2('k')} AS consistency, {_round2('v')} AS validity, CAST(rows AS BIGINT) AS rows,
  CAST(columns AS BIGINT) AS columns,
  CASE WHEN {h} >= 90 THEN 'Excelente' WHEN {h} >= 80 THEN 'Muy Bueno' WHEN {h} >= 70 THEN 'Bueno'
       WHEN {h} >= 60 THEN 'Aceptable' ELSE 'Requiere Mejora' END AS grade
FROM ({body})"""


# Per export file of the raw sales feed: rows, copies of a loaded line, lines whose
# transaction came first at an earlier (file_name, line_no), lines breaking a sales rule.
QUALITY_BY_FILE = f"""
WITH firsts AS (
  SELECT txn_id, file_name AS first_file, line_no AS first_line FROM txn_feed
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_name, line_no) = 1
),
ci AS (SELECT variant FROM label_map WHERE domain = 'city_invalid'),
lines AS (
  SELECT t.file_name, t.line_no, count(*) AS n,
    bool_or(t.file_name <> f.first_file OR t.line_no <> f.first_line) AS resent,
    bool_or(coalesce(t.quantity < 0, false) OR coalesce(t.unit_price <= 0, false)
            OR coalesce(t.shipping_cost < 0, false) OR coalesce(t.delivery_days < 0, false)
            OR coalesce(t.delivery_days >= 999, false) OR ci.variant IS NOT NULL) AS broken,
    min(t.arrived_at) AS first_at, max(t.arrived_at) AS last_at
  FROM txn_feed t
  LEFT JOIN firsts f ON f.txn_id = t.txn_id
  LEFT JOIN ci ON ci.variant = {key('t.city')}
  GROUP BY t.file_name, t.line_no
)
SELECT file_name, sum(n) AS rows, sum(n) - count(*) AS copies,
  count(*) FILTER (WHERE resent) AS resent,
  count(*) FILTER (WHERE broken) AS lines_breaking,
  100.0 * (sum(n) - count(*) + count(*) FILTER (WHERE resent)) / sum(n) AS duplicate_pct,
  100.0 * count(*) FILTER (WHERE broken) / count(*) AS breaking_pct,
  CAST(min(first_at) AS TIMESTAMP) AS first_arrival, CAST(max(last_at) AS TIMESTAMP) AS last_arrival
FROM lines GROUP BY file_name"""

PROFILE_REPORTS = {
    "null_profile": " UNION ALL ".join(_null_sql(ds, t, cols) for ds, t, _, cols, *_ in FEED_PROFILES),
    "duplicate_profile": " UNION ALL ".join(_dup_sql(ds, t, k, cols) for ds, t, k, cols, *_ in FEED_PROFILES),
    "consistency_profile": " UNION ALL ".join(
        _consistency_sql(ds, t, strings, syn) for ds, t, _, _, strings, _, syn in FEED_PROFILES),
    "outlier_profile": " UNION ALL ".join(
        _outlier_sql(ds, t, [c for c in _numeric(cols, strings) if c not in ex])
        for ds, t, _, cols, strings, ex, _ in FEED_PROFILES),
    "sales_rules": SALES_RULES_BODY,
    "inventory_rules": INVENTORY_RULES_BODY,
    "feedback_rules": FEEDBACK_RULES_BODY,
    "health_score": _health_sql(),
    "quality_by_file": QUALITY_BY_FILE,
}

# --- summaries of the clean tables --------------------------------------------------
CLEAN_NUMERIC = {
    "sales": ["sale_year", "quantity", "unit_price", "shipping_cost", "delivery_days", "gross_revenue",
              "net_revenue", "shipping_pct", "sla_gap", "sale_age_days"],
    "inventory": ["stock", "unit_cost", "reorder_point", "lead_time_days", "review_age_days", "stock_value",
                  "reorder_ratio"],
    "feedback": ["product_rating", "logistics_rating", "nps", "customer_age", "mean_rating"],
}
CLEAN_FLAGS = {
    "sales": ["quantity_imputed", "shipping_cost_imputed", "delivery_days_imputed", "city_invalid", "reliable"],
    "inventory": ["stock_imputed", "unit_cost_clipped", "lead_time_imputed", "category_imputed", "reliable"],
    "feedback": ["product_rating_imputed", "customer_age_imputed", "reliable"],
}
CLEAN_WIDTH = {"sales": 24, "inventory": 18, "feedback": 14, "master": 32}

DESCRIBE_BODY = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {ds}"
    for ds, cols in CLEAN_NUMERIC.items() for c in cols)

FLAGS_BODY = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, '{f}' AS flag, count(*) FILTER (WHERE {f}) AS flagged, "
    f"count(*) FILTER (WHERE {f}) / count(*) AS rate FROM {ds}"
    for ds, flags in CLEAN_FLAGS.items() for f in flags)

OVERVIEW_BODY = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, count(*) AS rows, CAST({w} AS INTEGER) AS n_columns, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {ds})) AS duplicate_rows FROM {ds}"
    for ds, w in CLEAN_WIDTH.items())

ZONES = """
z AS (SELECT city || ' · ' || warehouse AS zone, delivery_days AS x, nps AS y FROM master
      WHERE has_feedback AND delivery_days IS NOT NULL AND nps IS NOT NULL
        AND city IS NOT NULL AND warehouse IS NOT NULL),
zs AS (SELECT zone, count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
              regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay, count(DISTINCT x) AS dx FROM z GROUP BY zone),
zr AS (SELECT zone, n, sxy / sqrt(sxx * syy) AS r, sxy / sxx AS slope, ay - sxy / sxx * ax AS intercept,
              row_number() OVER (ORDER BY sxy / sqrt(sxx * syy), zone) AS rank
       FROM zs WHERE n >= 8 AND dx > 1 AND sxx > 0 AND syy > 0)"""

QUADRANT = """
qc AS (SELECT category, count(*) AS sales, avg(reorder_ratio) AS mean_reorder_ratio, avg(nps) AS mean_nps,
              avg(margin_pct) AS mean_margin_pct FROM master
       WHERE NOT is_orphan AND category IS NOT NULL GROUP BY category),
qm AS (SELECT median(mean_reorder_ratio) AS rm, median(mean_nps) AS nm FROM qc),
quadrant AS (SELECT qc.*, coalesce(qc.mean_reorder_ratio >= qm.rm AND qc.mean_nps < qm.nm, false) AS paradox
             FROM qc, qm)"""

WAREHOUSES = """
wr AS (SELECT warehouse, avg(review_age_days) AS mean_review_age_days,
              count(*) FILTER (WHERE has_feedback AND ticket_open) / nullif(count(*) FILTER (WHERE has_feedback), 0)
                AS ticket_rate
       FROM master WHERE warehouse IS NOT NULL GROUP BY warehouse),
stalest AS (SELECT warehouse FROM wr WHERE mean_review_age_days IS NOT NULL AND ticket_rate IS NOT NULL
            ORDER BY mean_review_age_days DESC, ticket_rate DESC, warehouse LIMIT 1)"""

REPORTS.update({
    "stream_sales_upsert": ("sales", """
SELECT txn_id, sku, sale_date, quantity, unit_price, shipping_cost, delivery_days, ship_status, city, channel,
  file_name, line_no, CAST(arrived_at AS TIMESTAMP) AS arrived_at FROM sales_first"""),
    "stream_monthly_revenue": ("sales", """
SELECT sale_month, sum(gross_revenue) AS gross_revenue, count(*) AS sales
FROM sales WHERE sale_month IS NOT NULL GROUP BY sale_month"""),
    "feedback_per_sale": ("master", """
SELECT txn_id, product_rating, logistics_rating, mean_rating AS _mean_rating, nps, ticket_open, recommends,
  nps_segment FROM fb_sale"""),
    "rating_nps_correlation": ("feedback", """
WITH b AS (SELECT nps_segment, CAST(logistics_rating AS DOUBLE) AS x, nps AS y FROM feedback
           WHERE logistics_rating >= 1 AND nps IS NOT NULL),
s AS (SELECT 'all' AS scope, count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM b
      UNION ALL
      SELECT nps_segment, count(*), regr_sxy(y, x), regr_sxx(y, x), regr_syy(y, x), regr_avgx(y, x), regr_avgy(y, x)
      FROM b GROUP BY nps_segment),
r AS (SELECT scope, n, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
             CASE WHEN sxx > 0 THEN sxy / sxx END AS slope, CASE WHEN sxx > 0 THEN ay - sxy / sxx * ax END AS intercept
      FROM s)
SELECT scope, n, r, slope, intercept,
  CASE WHEN scope <> 'all' OR r IS NULL THEN NULL WHEN abs(r) >= 0.5 THEN 'fuerte' WHEN abs(r) >= 0.3 THEN 'moderada'
       ELSE 'débil' END AS strength
FROM r"""),
    "loss_channel_mix": ("master", """
WITH c AS (SELECT channel, count(*) AS a, count(*) FILTER (WHERE margin < 0) AS l FROM master GROUP BY channel),
t AS (SELECT sum(a) AS ta, sum(l) AS tl FROM c)
SELECT channel, 'all' AS scope, coalesce(a / nullif(ta, 0), 0) AS share FROM c, t
UNION ALL SELECT channel, 'loss', coalesce(l / nullif(tl, 0), 0) FROM c, t"""),
    "worst_zone_trend": ("master", "WITH " + ZONES.strip() + """
SELECT zone, n, slope, intercept FROM zr WHERE rank = 1"""),
    "paradox_cause": ("master", "WITH " + QUADRANT.strip() + """
SELECT count(*) FILTER (WHERE paradox) AS paradox_categories,
  avg(mean_margin_pct) FILTER (WHERE paradox) AS paradox_margin,
  avg(mean_margin_pct) FILTER (WHERE NOT paradox) AS rest_margin,
  CASE WHEN count(*) FILTER (WHERE paradox) = 0 THEN NULL
       WHEN coalesce(avg(mean_margin_pct) FILTER (WHERE paradox) > avg(mean_margin_pct) FILTER (WHERE NOT paradox),
                     false) THEN 'sobreprecio' ELSE 'calidad de producto' END AS cause
FROM quadrant"""),
    "paradox_detail": ("master", "WITH " + QUADRANT.strip() + """,
chosen AS (SELECT category, mean_reorder_ratio, mean_nps, 'paradox' AS basis FROM quadrant WHERE paradox
           UNION ALL
           SELECT category, mean_reorder_ratio, mean_nps, 'lowest_nps' FROM (
             SELECT * FROM quadrant WHERE mean_nps IS NOT NULL ORDER BY mean_nps, category LIMIT 8)
           WHERE NOT EXISTS (SELECT 1 FROM quadrant WHERE paradox))
SELECT category, 'reorder_ratio' AS metric, mean_reorder_ratio AS value, basis FROM chosen
UNION ALL SELECT category, 'nps', mean_nps, basis FROM chosen"""),
    "executive_report": ("master", "WITH " + ZONES.strip() + "," + QUADRANT.strip() + "," + WAREHOUSES.strip() + """
SELECT count(*) FILTER (WHERE margin < 0) AS loss_sales,
  count(DISTINCT CASE WHEN margin < 0 THEN sku END) AS loss_skus,
  coalesce(sum(margin) FILTER (WHERE margin < 0), 0) AS total_loss,
  (SELECT zone FROM zr WHERE rank = 1) AS worst_zone, (SELECT r FROM zr WHERE rank = 1) AS worst_zone_r,
  coalesce(sum(revenue_at_risk), 0) AS revenue_at_risk,
  CASE WHEN coalesce(sum(gross_revenue), 0) = 0 THEN 0 ELSE sum(revenue_at_risk) / sum(gross_revenue) END
    AS at_risk_share,
  coalesce((SELECT string_agg(category, ', ' ORDER BY category) FROM quadrant WHERE paradox), '')
    AS paradox_categories,
  (SELECT warehouse FROM stalest) AS stalest_warehouse,
  count(*) AS sales, coalesce(sum(gross_revenue), 0) AS gross_revenue,
  100.0 * count(*) FILTER (WHERE is_orphan) / count(*) AS orphan_pct,
  100.0 * count(*) FILTER (WHERE is_late) / count(*) AS late_pct,
  avg(nps) FILTER (WHERE has_feedback) AS mean_nps
FROM master"""),
    "subset_top_lists": ("master", """
WITH l AS (
  SELECT 'lowest_margin_categories' AS list, category AS name, avg(margin_pct) FILTER (WHERE NOT is_orphan) AS value,
         true AS asc_order FROM master WHERE category IS NOT NULL GROUP BY category
  UNION ALL SELECT 'slowest_cities', city, avg(delivery_days), false FROM master WHERE city IS NOT NULL GROUP BY city
  UNION ALL SELECT 'late_cities', city, avg(CAST(coalesce(is_late, false) AS INTEGER)), false FROM master
            WHERE city IS NOT NULL GROUP BY city
  UNION ALL SELECT 'channels_by_revenue', channel, sum(gross_revenue), false FROM master
            WHERE channel IS NOT NULL GROUP BY channel
  UNION ALL SELECT 'channels_by_risk', channel, sum(revenue_at_risk), false FROM master
            WHERE channel IS NOT NULL GROUP BY channel
  UNION ALL SELECT 'stalest_warehouses', warehouse, avg(review_age_days), false FROM master
            WHERE warehouse IS NOT NULL GROUP BY warehouse)
SELECT list, CAST(rank AS INTEGER) AS rank, name, value FROM (
  SELECT list, name, CAST(value AS DOUBLE) AS value,
         row_number() OVER (PARTITION BY list ORDER BY CASE WHEN asc_order THEN value ELSE -value END, name) AS rank
  FROM l WHERE value IS NOT NULL) WHERE rank <= 3"""),
})

REPORTS.update({
    # Per sale month: sales whose kept record (first by file position) arrived more than
    # seven UTC calendar days after the sale, and the revenue they carry.
    "late_arrivals": ("sales", """
WITH kept AS (
  SELECT txn_id, arrived_at FROM txn_feed
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_name, line_no) = 1
),
lags AS (
  SELECT s.sale_month, s.gross_revenue,
    date_diff('day', s.sale_date, CAST(timezone('UTC', k.arrived_at) AS DATE)) AS lag
  FROM sales s LEFT JOIN kept k ON k.txn_id = s.txn_id
  WHERE s.sale_date IS NOT NULL
)
SELECT sale_month, count(*) AS sales, count(*) FILTER (WHERE lag > 7) AS late_sales,
  count(*) FILTER (WHERE lag > 7) / count(*) AS late_rate,
  sum(gross_revenue) AS gross_revenue,
  sum(CASE WHEN lag > 7 THEN gross_revenue ELSE 0.0 END) AS late_revenue,
  sum(CASE WHEN lag > 7 THEN gross_revenue ELSE 0.0 END) / nullif(sum(gross_revenue), 0) AS late_revenue_share,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY sale_month"""),
})
REPORTS.update({
    "uncatalogued_skus": ("master", """
WITH gaps AS (
  SELECT sku, count(*) AS sales, sum(revenue_at_risk) AS revenue_at_risk, min(sale_month) AS first_month,
    max(sale_month) AS last_month FROM master WHERE is_orphan AND sku IS NOT NULL GROUP BY sku
),
sold AS (SELECT sku, count(*) AS n FROM master WHERE NOT is_orphan GROUP BY sku),
near AS (
  SELECT g.sku, i.sku AS candidate, coalesce(s.n, 0) AS n
  FROM gaps g JOIN inventory i ON damerau_levenshtein(g.sku, i.sku) = 1 LEFT JOIN sold s ON s.sku = i.sku
),
best AS (
  SELECT sku, count(*) OVER (PARTITION BY sku) AS candidates, candidate FROM near
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY n DESC, candidate) = 1
)
SELECT g.*, coalesce(b.candidates, 0) AS candidates, b.candidate AS likely_sku FROM gaps g LEFT JOIN best b ON b.sku = g.sku"""),
    "master_cube": ("master", """
WITH m AS (
  SELECT coalesce(channel, '(Sin dato)') AS channel, coalesce(city, '(Sin dato)') AS city,
    coalesce(warehouse, '(Sin dato)') AS warehouse, coalesce(category, '(Sin dato)') AS category,
    gross_revenue, revenue_at_risk, margin, nps, is_late, is_orphan, has_feedback FROM master
)
SELECT channel, city, warehouse, category, count(*) AS sales, round(coalesce(sum(gross_revenue), 0), 4) AS gross_revenue,
  round(coalesce(sum(revenue_at_risk), 0), 4) AS revenue_at_risk, round(coalesce(sum(margin), 0), 4) AS margin,
  count(*) FILTER (WHERE is_late) AS late_sales, count(*) FILTER (WHERE margin < 0) AS loss_sales,
  count(*) FILTER (WHERE is_orphan) AS orphan_sales, count(*) FILTER (WHERE has_feedback) AS feedback_sales,
  count(nps) AS nps_sales, round(coalesce(sum(nps), 0), 4) AS nps_sum
FROM m GROUP BY CUBE (channel, city, warehouse, category) HAVING count(*) > 0"""),
    "filter_members": ("master", """
SELECT 'sales' AS dataset, txn_id AS record_id, channel, city, NULL::VARCHAR AS warehouse, NULL::VARCHAR AS category,
  NULL::VARCHAR AS nps_segment FROM sales
UNION ALL SELECT 'inventory', sku, NULL, NULL, warehouse, category, NULL FROM inventory
UNION ALL SELECT 'feedback', feedback_id, NULL, NULL, NULL, NULL, nps_segment FROM feedback"""),
    "price_slips": ("sales", """
WITH usual AS (
  SELECT sku, median(unit_price) AS median_price FROM sales WHERE sku IS NOT NULL AND unit_price > 0
  GROUP BY sku HAVING count(*) >= 3
),
months AS (SELECT sale_month, sum(gross_revenue) AS revenue FROM sales GROUP BY sale_month)
SELECT s.txn_id, s.sku, s.sale_month, s.unit_price, u.median_price, s.unit_price / u.median_price AS price_ratio,
  s.gross_revenue, s.gross_revenue / nullif(m.revenue, 0) AS month_share
FROM sales s JOIN usual u ON u.sku = s.sku LEFT JOIN months m ON m.sale_month = s.sale_month
WHERE s.unit_price > 0 AND (s.unit_price / u.median_price >= 100 OR s.unit_price / u.median_price <= 0.01)"""),
    "complaint_terms": ("master", """
WITH opinions AS (
  SELECT nps_segment = 'Detractor' AS critic,
    list_distinct(list_transform(regexp_extract_all(comment_text, '[\\p{L}\\p{M}]+'), lambda w: lower(w))) AS words
  FROM feedback WHERE nps_segment IN ('Detractor', 'Promotor') AND comment_text <> 'Sin_Comentario'
),
totals AS (SELECT count(*) FILTER (WHERE critic) AS critics, count(*) FILTER (WHERE NOT critic) AS fans FROM opinions),
words AS (
  SELECT word, count(*) FILTER (WHERE critic) AS detractors, count(*) FILTER (WHERE NOT critic) AS promoters
  FROM (SELECT critic, unnest(words) AS word FROM opinions) GROUP BY word HAVING count(*) >= 10
)
SELECT word, detractors, promoters, detractors / nullif(critics, 0) AS detractor_share, promoters / nullif(fans, 0) AS promoter_share,
  (detractors / nullif(critics, 0)) / nullif(promoters / nullif(fans, 0), 0) AS lift
FROM words CROSS JOIN totals"""),
})
SNAPSHOTS = f"""
snaps AS (
  SELECT snapshot_date, upper({trim('sku')}) AS sku, warehouse, stock, unit_cost FROM stock_history
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, upper({trim('sku')}) ORDER BY file_name, line_no) = 1
)"""

REPORTS.update({
    "snapshot_changes": ("sales", f"""
WITH {SNAPSHOTS},
dates AS (SELECT d AS snapshot_date, lag(d) OVER (ORDER BY d) AS previous_date FROM (SELECT DISTINCT snapshot_date AS d FROM snaps)),
later AS (SELECT * FROM snaps JOIN dates USING (snapshot_date) WHERE previous_date IS NOT NULL),
earlier AS (SELECT s.*, d.snapshot_date AS next_date FROM snaps s JOIN dates d ON d.previous_date = s.snapshot_date)
SELECT coalesce(l.snapshot_date, e.next_date) AS snapshot_date, coalesce(l.sku, e.sku) AS sku,
  coalesce(l.previous_date, e.snapshot_date) AS previous_date,
  CASE WHEN e.sku IS NULL THEN 'added' WHEN l.sku IS NULL THEN 'removed' ELSE 'changed' END AS change,
  e.warehouse AS warehouse_before, l.warehouse AS warehouse_after, e.stock AS stock_before, l.stock AS stock_after,
  e.unit_cost AS unit_cost_before, l.unit_cost AS unit_cost_after
FROM later l FULL JOIN earlier e ON e.next_date = l.snapshot_date AND e.sku = l.sku
WHERE e.sku IS NULL OR l.sku IS NULL OR e.warehouse IS DISTINCT FROM l.warehouse OR e.stock IS DISTINCT FROM l.stock
  OR e.unit_cost IS DISTINCT FROM l.unit_cost"""),
    "frozen_stock": ("sales", f"""
WITH {SNAPSHOTS},
latest AS (SELECT * FROM snaps WHERE snapshot_date = (SELECT max(snapshot_date) FROM snaps) AND stock > 0),
days AS (SELECT DISTINCT snapshot_date AS d FROM snaps),
breaks AS (
  SELECT l.sku, max(days.d) FILTER (WHERE s.stock IS DISTINCT FROM l.stock) AS last_break
  FROM latest l CROSS JOIN days LEFT JOIN snaps s ON s.sku = l.sku AND s.snapshot_date = days.d GROUP BY l.sku
),
frozen AS (
  SELECT l.*, (SELECT min(d) FROM days WHERE b.last_break IS NULL OR d > b.last_break) AS frozen_since
  FROM latest l JOIN breaks b ON b.sku = l.sku
)
SELECT sku, warehouse, stock, stock * unit_cost AS stock_value, frozen_since,
  CAST(date_diff('day', frozen_since, snapshot_date) AS INTEGER) AS frozen_days,
  coalesce((SELECT sum(quantity) FROM sales s WHERE s.sku = f.sku AND s.sale_date > f.frozen_since
            AND s.sale_date <= f.snapshot_date), 0) AS units_sold
FROM frozen f WHERE date_diff('day', frozen_since, snapshot_date) >= 90"""),
    "oversold_sales": ("sales", f"""
WITH {SNAPSHOTS},
dated AS (
  SELECT s.txn_id, s.sku, s.sale_date, s.is_late, k.snapshot_date, k.stock
  FROM sales s ASOF JOIN (SELECT * FROM snaps WHERE stock >= 0) k ON k.sku = s.sku AND s.sale_date > k.snapshot_date
),
summed AS (
  SELECT d.*, (SELECT sum(quantity) FROM sales x WHERE x.sku = d.sku AND x.sale_date > d.snapshot_date
               AND x.sale_date <= d.sale_date) AS units_since FROM dated d
)
SELECT txn_id, sku, sale_date, snapshot_date, stock, units_since, units_since - stock AS shortfall, is_late
FROM summed WHERE units_since > stock"""),
    "freight_audit": ("sales", f"""
WITH named AS (SELECT c.*, s.txn_id FROM carrier_feed c JOIN sales s ON s.txn_id = upper({trim('c.order_ref')})),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id, carrier, picked_up, delivered, town, item, units, declared_value, charged) AS n
  FROM named
),
billed AS (
  SELECT txn_id, count(*) AS bills, round(sum(charged), 4) AS charged,
    round(coalesce(sum(charged) FILTER (WHERE n > 1), 0), 4) AS repeated_charge FROM numbered GROUP BY txn_id
)
SELECT b.*, s.shipping_cost, s.shipping_cost_imputed, round(b.charged - b.repeated_charge - s.shipping_cost, 4) AS difference,
  round(s.gross_revenue - (b.charged - b.repeated_charge), 4) AS net_revenue_billed
FROM billed b JOIN sales s ON s.txn_id = b.txn_id"""),
})
REPORTS.update({
    "describe_table": ("master", DESCRIBE_BODY),
    "repair_flag_summary": ("master", FLAGS_BODY),
    "dataset_overview": ("master", OVERVIEW_BODY),
})


def reference_sql(name: str) -> str | None:
    """Full DuckDB SQL for a report over the raw feed tables, or None if there is none."""
    if name in PROFILE_REPORTS:
        return PROFILE_REPORTS[name].strip()
    if name not in REPORTS:
        return None
    base, body = REPORTS[name]
    needed = NEEDS[base] + [base]
    if name == "feedback_kpis":
        needed = ["sales", "feedback"]
    ctes = ",\n".join(CTES[n].strip() for n in dict.fromkeys(needed))
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in list(REPORTS) + list(PROFILE_REPORTS)}
