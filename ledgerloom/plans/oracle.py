"""DuckDB SQL stating the results of the core cleaning and loading jobs, over the
source tables registered as views under their own names.

The SQL is an independent statement of each job's rules (used by the tests to check
the Spark jobs); it is composed from shared common table expressions.
"""

from __future__ import annotations

# Title case as the Spark jobs do it: lower-case, then upper-case the first letter
# of each space-separated word.
_INITCAP = "list_aggr(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ')"


def _initcap(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {_INITCAP.format(x=x)} END"


def _collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '[\\p{{Z}}\\x{{09}}-\\x{{0D}}\\x{{85}}]+', ' ', 'g'))"


def _date(x: str, fmt_sql: str, shape: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{shape}') THEN try_strptime({x}, '{fmt_sql}')::DATE END"


ORDER_DATE = [  # (Spark pattern, strptime pattern, whole-value shape)
    ("MMMM dd, yyyy", "%B %d, %Y", "[A-Za-z]+ [0-9]{2}, [0-9]{4}"),
    ("yyyy/MM/dd", "%Y/%m/%d", "[0-9]{4}/[0-9]{2}/[0-9]{2}"),
    ("dd-MM-yyyy", "%d-%m-%Y", "[0-9]{2}-[0-9]{2}-[0-9]{4}"),
    ("dd/MM/yyyy", "%d/%m/%Y", "[0-9]{2}/[0-9]{2}/[0-9]{4}"),
    ("yyyy-MM-dd", "%Y-%m-%d", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("MM/dd/yyyy", "%m/%d/%Y", "[0-9]{2}/[0-9]{2}/[0-9]{4}"),
]
PRICE_MONTH = [ORDER_DATE[4], ORDER_DATE[2], ORDER_DATE[3], ORDER_DATE[1]]


def _parse(x: str, formats) -> str:
    return "coalesce(" + ", ".join(_date(x, f, s) for _, f, s in formats) + ")"


PRODUCTS_CTE = f"""
products_dedup AS (SELECT DISTINCT * FROM child_products),
products_t AS (
  SELECT product_name AS raw_name, product_id AS raw_id, category AS raw_category,
         trim(product_id) AS pid,
         replace({_collapse('product_name')}, 'Trailpeak', 'Fieldmark') AS nm,
         {_collapse('category')} AS cat
  FROM products_dedup),
products_valid AS (
  SELECT pid AS product_id, sha256(pid) AS product_code,
         coalesce(regexp_extract(nm, '\\((.*)\\)', 1), '') AS variant,
         replace({_initcap("trim(regexp_replace(nm, '\\(.*\\)', ''))")}, 'Protien', 'Protein') AS product,
         replace({_initcap('cat')}, 'Protien', 'Protein') AS category
  FROM products_t WHERE coalesce(regexp_full_match(pid, '[0-9]{{8}}'), false)),
child_dim_products AS (
  SELECT DISTINCT v.product_code, d.division, v.category, v.product, v.variant
  FROM products_valid v LEFT JOIN category_divisions d ON d.category = v.category),
lookup AS (SELECT DISTINCT product_id, product_code FROM products_valid)
"""

FIRST_LINES_CTE = """
first_at AS (SELECT file_name, min(file_modified) AS file_modified FROM order_lines GROUP BY file_name),
first_lines AS (SELECT o.* FROM order_lines o JOIN first_at f USING (file_name, file_modified)),
dedup_lines AS (SELECT DISTINCT * FROM first_lines)
"""

def orders_cte(source: str, p: str = "") -> str:
    """Cleaning of deduplicated order lines in ``source`` as CTEs ``{p}t``, ``{p}t2``,
    ``{p}t3`` (every line with its ``reasons``) and ``{p}silver`` (valid lines)."""
    return f"""
{p}t AS (
  SELECT d.*, trim(order_id) AS oid, trim(product_id) AS tpid, trim(customer_id) AS cid, trim(order_qty) AS qty,
         regexp_replace(trim(order_placement_date), '^[A-Za-z]+,\\s*', '') AS dtxt
  FROM {source} d),
{p}t2 AS (
  SELECT {p}t.*, {_parse('dtxt', ORDER_DATE)} AS odate, l.product_code,
         coalesce(length(oid) = 12 AND NOT regexp_matches(oid, '\\s'), false) AS ok_oid,
         coalesce(regexp_full_match(tpid, '[0-9]{{8}}'), false) AS ok_pid,
         coalesce(regexp_full_match(cid, '[0-9]+'), false) AS ok_cid,
         coalesce(regexp_full_match(qty, '[+-]?[0-9]+(\\.[0-9]+)?'), false) AS ok_qty
  FROM {p}t LEFT JOIN lookup l ON l.product_id = {p}t.tpid),
{p}t3 AS (
  SELECT {p}t2.*, list_filter([
      CASE WHEN NOT ok_oid THEN 'order_id' END, CASE WHEN NOT ok_pid THEN 'product_id' END,
      CASE WHEN NOT ok_cid THEN 'customer_id' END, CASE WHEN NOT ok_qty THEN 'order_qty' END,
      CASE WHEN odate IS NULL THEN 'order_date' END,
      CASE WHEN ok_pid AND product_code IS NULL THEN 'product_unknown' END], lambda x: x IS NOT NULL) AS reasons
  FROM {p}t2),
{p}silver AS (
  SELECT oid AS order_id, odate AS order_date, try_cast(cid AS BIGINT) AS customer_code, tpid AS product_id,
         product_code, try_cast(regexp_extract(qty, '^([+-]?[0-9]+)', 1) AS BIGINT) AS quantity, file_name
  FROM {p}t3 WHERE len(reasons) = 0)
"""


ORDERS_CTE = orders_cte("dedup_lines")

PRICES_CTE = f"""
prices_dedup AS (SELECT DISTINCT * FROM child_prices),
pt AS (
  SELECT p.*, trim(product_id) AS pid, replace(trim(month), ' ', '') AS mtxt,
         replace(trim(gross_price), '-', '') AS ptxt
  FROM prices_dedup p),
pt2 AS (
  SELECT pt.*, {_parse('mtxt', PRICE_MONTH)} AS m, l.product_code,
         coalesce(regexp_full_match(pid, '[0-9]{{8}}'), false) AS ok_pid,
         coalesce(CASE WHEN regexp_full_match(ptxt, '[+-]?[0-9]+(\\.[0-9]+)?')
                       THEN try_cast(regexp_extract(ptxt, '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS price
  FROM pt LEFT JOIN lookup l ON l.product_id = pt.pid),
pt3 AS (
  SELECT pt2.*, list_filter([
      CASE WHEN NOT ok_pid THEN 'product_id' END, CASE WHEN m IS NULL THEN 'month' END,
      CASE WHEN ok_pid AND product_code IS NULL THEN 'product_unknown' END], lambda x: x IS NOT NULL) AS reasons
  FROM pt2),
kept AS (SELECT product_code, pid AS product_id, m AS month, price AS price_inr FROM pt3 WHERE len(reasons) = 0),
child_prices_yearly AS (
  SELECT product_code, CAST(arg_max(price_inr, (month, price_inr)) AS BIGINT) AS price_inr,
         CAST(year(month) AS INTEGER) AS year
  FROM kept GROUP BY product_code, year(month))
"""

SILVER_ORDERS = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}
SELECT * FROM silver"""

ORDER_QUARANTINE = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}
SELECT order_id, order_placement_date, customer_id, product_id, order_qty, file_name, reasons
FROM t3 WHERE len(reasons) > 0"""

BACKFILL_ORDERS = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS date, product_code, customer_code,
       CAST(sum(quantity) AS BIGINT) AS sold_quantity
FROM silver GROUP BY ALL"""

DATE_FORMAT_AUDIT = f"""WITH {FIRST_LINES_CTE},
t AS (SELECT order_placement_date AS raw, regexp_replace(trim(order_placement_date), '^[A-Za-z]+,\\s*', '') AS d
      FROM dedup_lines)
SELECT CASE WHEN raw IS NULL THEN 'null' """ + "".join(
    f"WHEN {_date('d', f, s)} IS NOT NULL THEN '{name}' " for name, f, s in ORDER_DATE
) + """ELSE 'unparsed' END AS format, count(*) AS lines FROM t GROUP BY ALL"""

BUILD_DIM_PRODUCTS = f"""WITH {PRODUCTS_CTE}
SELECT product_code, division, category, product, variant FROM parent_products
WHERE product_code NOT IN (SELECT product_code FROM child_dim_products)
UNION ALL SELECT * FROM child_dim_products"""

PRODUCT_QUARANTINE = f"""WITH {PRODUCTS_CTE}
SELECT raw_name AS product_name, raw_id AS product_id, raw_category AS category, 'product_id' AS reason
FROM products_t WHERE NOT coalesce(regexp_full_match(pid, '[0-9]{{8}}'), false)"""

BUILD_DIM_PRICES = f"""WITH {PRODUCTS_CTE}, {PRICES_CTE}
SELECT product_code, price_inr, year FROM parent_prices p
WHERE NOT EXISTS (SELECT 1 FROM child_prices_yearly c WHERE c.product_code = p.product_code AND c.year = p.year)
UNION ALL SELECT product_code, price_inr, year FROM child_prices_yearly"""

PRICE_QUARANTINE = f"""WITH {PRODUCTS_CTE}, {PRICES_CTE}
SELECT product_id, month, gross_price, reasons FROM pt3 WHERE len(reasons) > 0"""

CUSTOMERS_CTE = f"""
cd AS (SELECT DISTINCT * FROM child_customers),
ct AS (
  SELECT trim(customer_id) AS cid, {_initcap(_collapse('customer_name'))} AS name, {_collapse('city')} AS city_text
  FROM cd WHERE coalesce(regexp_full_match(trim(customer_id), '[0-9]+'), false)),
cm AS (
  SELECT ct.cid, ct.name,
         CASE WHEN coalesce(s.city, ct.city_text) IN (SELECT city FROM city_spellings)
              THEN coalesce(s.city, ct.city_text) END AS city
  FROM ct LEFT JOIN city_spellings s ON s.spelling = ct.city_text),
cf AS (
  SELECT DISTINCT cm.cid, cm.name, coalesce(cm.city, o.city) AS city
  FROM cm LEFT JOIN city_overrides o ON trim(o.customer_id) = cm.cid),
child_dim_customers AS (
  SELECT CAST(cid AS BIGINT) AS customer_code, concat_ws('-', name, city) AS customer,
         'India' AS market, 'Fieldmark' AS platform, 'Acquisition' AS channel FROM cf)
"""

BUILD_DIM_CUSTOMERS = f"""WITH {CUSTOMERS_CTE}
SELECT * FROM parent_customers WHERE customer_code NOT IN (SELECT customer_code FROM child_dim_customers)
UNION ALL SELECT * FROM child_dim_customers"""

CUSTOMER_CITY_REVIEW = f"""WITH {CUSTOMERS_CTE}
SELECT CAST(cid AS BIGINT) AS customer_code, name AS customer_name FROM cf WHERE city IS NULL"""

LOAD_PARENT_FACT = """WITH first_at AS (SELECT file_name, min(file_modified) AS file_modified FROM parent_fact GROUP BY 1)
SELECT try_cast(date AS DATE) AS date, product_code, try_cast(customer_code AS BIGINT) AS customer_code,
       try_cast(sold_quantity AS BIGINT) AS sold_quantity
FROM parent_fact JOIN first_at USING (file_name, file_modified)"""

DEDUPE_ORDER_LINES = "SELECT DISTINCT * FROM order_lines"

FILE_LINEAGE_SUMMARY = """SELECT file_name, file_modified, count(*) AS rows, max(file_size) AS file_size
FROM order_lines GROUP BY ALL"""

CROSS_FILE_COPIES = f"""WITH {FIRST_LINES_CTE}
SELECT order_id, order_placement_date, customer_id, product_id, order_qty,
       count(DISTINCT file_name) AS files, count(*) AS rows
FROM first_lines GROUP BY ALL HAVING count(DISTINCT file_name) > 1"""

REDELIVERED_FILES = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, file_name, count(DISTINCT file_modified) AS deliveries,
       min(file_modified) AS first_modified, max(file_modified) AS last_modified
FROM {t} GROUP BY file_name HAVING count(DISTINCT file_modified) > 1"""
    for t in ("order_lines", "landing_text", "parent_fact")
)

# Landing files, increments and the gold fact ------------------------------------------

_HEADER = "order_id,order_placement_date,customer_id,product_id,order_qty"
_QUOTED = '"([^"]|"")*"'
_FIELD = '("(?:[^"]|"")*"|[^,]*)'


def _unquote(x: str) -> str:
    return (f"nullif(CASE WHEN length({x}) >= 2 AND {x} LIKE '\"%\"' "
            f"THEN replace({x}[2:-2], '\"\"', '\"') ELSE {x} END, '')")


LANDING_CTE = f"""
land_first AS (SELECT file_name, min(file_modified) AS first_at FROM landing_text GROUP BY file_name),
land_deliveries AS (
  SELECT file_name, file_modified, arg_min(line, line_no) AS header,
         count(CASE WHEN line_no > 1 AND line <> '' THEN 1 END) AS data_lines
  FROM landing_text GROUP BY file_name, file_modified),
land_log AS (
  SELECT d.file_name, d.file_modified,
         CASE WHEN d.file_modified > f.first_at THEN 'skipped_repeat'
              WHEN d.header IS DISTINCT FROM '{_HEADER}' THEN 'refused_header'
              ELSE 'loaded' END AS status,
         d.data_lines
  FROM land_deliveries d JOIN land_first f USING (file_name)),
land_taken AS (
  SELECT l.file_name, l.file_modified, l.line_no, l.line,
         CAST(length(regexp_replace(l.line, '{_QUOTED}', '', 'g'))
              - length(replace(regexp_replace(l.line, '{_QUOTED}', '', 'g'), ',', '')) + 1 AS INTEGER) AS field_count
  FROM landing_text l JOIN land_log g USING (file_name, file_modified)
  WHERE g.status = 'loaded' AND l.line_no > 1 AND l.line <> ''),
land_split AS (
  SELECT file_name, file_modified, line_no,
         regexp_extract(line, '^{_FIELD},{_FIELD},{_FIELD},{_FIELD},{_FIELD}$', ['f1', 'f2', 'f3', 'f4', 'f5']) AS r
  FROM land_taken WHERE field_count = 5),
land_bronze AS (
  SELECT {_unquote('r.f1')} AS order_id, {_unquote('r.f2')} AS order_placement_date,
         {_unquote('r.f3')} AS customer_id, {_unquote('r.f4')} AS product_id, {_unquote('r.f5')} AS order_qty,
         file_name, file_modified, line_no
  FROM land_split),
land_accounting AS (
  SELECT g.file_name, g.file_modified, g.status, g.data_lines,
         (SELECT count(*) FROM land_bronze b WHERE b.file_name = g.file_name AND b.file_modified = g.file_modified)
           AS loaded_rows,
         (SELECT count(*) FROM land_taken m
          WHERE m.file_name = g.file_name AND m.file_modified = g.file_modified AND m.field_count <> 5)
           AS malformed_lines
  FROM land_log g),
inc_lines AS (
  SELECT DISTINCT order_id, order_placement_date, customer_id, product_id, order_qty, file_name, file_modified
  FROM land_bronze)
"""

INCREMENT_CTE = orders_cte("inc_lines", "inc_")

CHILD_FACT_CTE = """
all_silver AS (SELECT * FROM silver UNION ALL SELECT * FROM inc_silver),
backfill_fact AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS date, product_code, customer_code,
         CAST(sum(quantity) AS BIGINT) AS sold_quantity
  FROM silver GROUP BY ALL),
child_fact AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS date, product_code, customer_code,
         CAST(sum(quantity) AS BIGINT) AS sold_quantity
  FROM all_silver GROUP BY ALL)
"""

PARENT_FACT_CTE = """
parent_first AS (SELECT file_name, min(file_modified) AS file_modified FROM parent_fact GROUP BY 1),
parent_rows AS (
  SELECT try_cast(date AS DATE) AS date, product_code, try_cast(customer_code AS BIGINT) AS customer_code,
         try_cast(sold_quantity AS BIGINT) AS sold_quantity
  FROM parent_fact JOIN parent_first USING (file_name, file_modified))
"""

GOLD_CTE = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}, {LANDING_CTE}, {INCREMENT_CTE},
{CHILD_FACT_CTE}, {PARENT_FACT_CTE},
gold AS (SELECT *, 'parent' AS origin FROM parent_rows UNION ALL SELECT *, 'child' AS origin FROM child_fact)
"""

CALENDAR_CTE = """
calendar AS (
  SELECT CAST(m AS DATE) AS month_start_date, CAST(strftime(m, '%Y%m') AS INTEGER) AS date_key,
         CAST(year(m) AS INTEGER) AS year, strftime(m, '%B') AS month_name, strftime(m, '%b') AS month_short_name,
         'Q' || quarter(m) AS quarter, year(m) || '-Q' || quarter(m) AS year_quarter
  FROM (SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS m))
"""

DIMS_CTE = f"""{PRICES_CTE}, {CUSTOMERS_CTE}, {CALENDAR_CTE},
dim_customers AS (
  SELECT customer_code, customer, market, platform, channel FROM parent_customers
  WHERE customer_code NOT IN (SELECT customer_code FROM child_dim_customers)
  UNION ALL SELECT * FROM child_dim_customers),
dim_products AS (
  SELECT product_code, division, category, product, variant FROM parent_products
  WHERE product_code NOT IN (SELECT product_code FROM child_dim_products)
  UNION ALL SELECT * FROM child_dim_products),
dim_prices AS (
  SELECT product_code, price_inr, year FROM parent_prices p
  WHERE NOT EXISTS (SELECT 1 FROM child_prices_yearly c WHERE c.product_code = p.product_code AND c.year = p.year)
  UNION ALL SELECT product_code, price_inr, year FROM child_prices_yearly)
"""

VIEW_CTE = GOLD_CTE + f""", {DIMS_CTE},
view AS (
  SELECT g.date, g.product_code, g.customer_code, c.date_key, c.year, c.month_name, c.month_short_name, c.quarter,
         c.year_quarter, dc.customer, dc.market, dc.platform, dc.channel, dp.division, dp.category, dp.product,
         dp.variant, g.sold_quantity, pr.price_inr, g.sold_quantity * pr.price_inr AS total_amount_inr
  FROM gold g
  LEFT JOIN calendar c ON c.month_start_date = g.date
  LEFT JOIN dim_customers dc ON dc.customer_code = g.customer_code
  LEFT JOIN dim_products dp ON dp.product_code = g.product_code
  LEFT JOIN dim_prices pr ON pr.product_code = g.product_code AND pr.year = year(g.date))
"""

INGEST_LANDING_FILES = f"""WITH {LANDING_CTE}
SELECT order_id, order_placement_date, customer_id, product_id, order_qty, file_name, file_modified FROM land_bronze"""

MALFORMED_LANDING_LINES = f"""WITH {LANDING_CTE}
SELECT file_name, line_no, line, field_count FROM land_taken WHERE field_count <> 5"""

LANDING_FILE_LOG = f"""WITH {LANDING_CTE}
SELECT file_name, file_modified, status, CAST(data_lines AS BIGINT) AS data_lines,
       CAST(CASE WHEN status = 'loaded' THEN loaded_rows ELSE 0 END AS BIGINT) AS loaded_rows,
       CAST(CASE WHEN status = 'loaded' THEN malformed_lines ELSE 0 END AS BIGINT) AS malformed_lines
FROM land_accounting"""

INCREMENT_ORDERS = GOLD_CTE + "SELECT * FROM child_fact"

GOLD_FACT_ORDERS = GOLD_CTE + "SELECT * FROM gold"

ORDER_ROW_CHANGES = GOLD_CTE + """
SELECT a.date, a.product_code, a.customer_code,
       CASE WHEN b.date IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       b.sold_quantity AS before_quantity, a.sold_quantity AS after_quantity
FROM child_fact a LEFT JOIN backfill_fact b
  ON a.date = b.date AND a.product_code = b.product_code AND a.customer_code IS NOT DISTINCT FROM b.customer_code
WHERE b.date IS NULL OR a.sold_quantity IS DISTINCT FROM b.sold_quantity"""

STREAM_MONTHLY_QUANTITY = GOLD_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS date, product_code,
       CAST(sum(quantity) AS BIGINT) AS sold_quantity, count(*) AS lines
FROM inc_silver GROUP BY ALL"""

STREAM_ORDER_REJECTS = GOLD_CTE + """
SELECT file_name, reason, count(*) AS lines
FROM (SELECT file_name, unnest(reasons) AS reason FROM inc_t3 WHERE len(reasons) > 0) GROUP BY ALL"""

LATE_ORDER_LINES = GOLD_CTE + """,
lm AS (
  SELECT CAST(strptime(regexp_extract(file_name, '^orders_([0-9]{4}_[0-9]{2})_', 1) || '_01', '%Y_%m_%d') AS DATE)
           AS file_month,
         CAST(date_trunc('month', order_date) AS DATE) AS order_month, quantity
  FROM all_silver)
SELECT file_month, order_month, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM lm WHERE order_month < file_month GROUP BY ALL"""

ORDER_BASKET_STATS = GOLD_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       count(*) AS lines, count(*) / count(DISTINCT order_id) AS avg_lines,
       CAST(sum(quantity) AS DOUBLE) / count(DISTINCT order_id) AS avg_quantity
FROM all_silver GROUP BY ALL"""

HOT_CUSTOMER_SHARE = GOLD_CTE + """
SELECT customer_code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) / (SELECT count(*) FROM all_silver) AS line_share
FROM all_silver GROUP BY ALL"""

CUSTOMER_COHORTS = GOLD_CTE + """,
known AS (SELECT customer_code, date FROM gold WHERE customer_code IS NOT NULL),
first_seen AS (SELECT customer_code, min(date) AS cohort FROM known GROUP BY 1)
SELECT f.cohort, k.date, CAST(datediff('month', f.cohort, k.date) AS INTEGER) AS months_since,
       count(DISTINCT k.customer_code) AS customers
FROM known k JOIN first_seen f USING (customer_code) GROUP BY ALL"""

PRODUCT_MONTH_QUANTITY = GOLD_CTE + """
SELECT product_code, date, CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity,
       count(DISTINCT customer_code) AS customers
FROM gold GROUP BY ALL"""

SALES_VIEW = VIEW_CTE + "SELECT * FROM view"


def _view_sum(expr: str) -> str:
    return f"CAST(sum({expr}) AS BIGINT)"


QUARTERLY_SALES = VIEW_CTE + f"""
SELECT year_quarter, {_view_sum('sold_quantity')} AS sold_quantity, {_view_sum('total_amount_inr')} AS total_amount_inr
FROM view GROUP BY ALL"""

CATEGORY_PERFORMANCE = VIEW_CTE + f"""
SELECT category, product, {_view_sum('sold_quantity')} AS sold_quantity,
       {_view_sum('total_amount_inr')} AS total_amount_inr
FROM view GROUP BY ALL"""

CUSTOMER_ORDERS = VIEW_CTE + f"""
SELECT customer_code, customer, {_view_sum('sold_quantity')} AS sold_quantity,
       {_view_sum('total_amount_inr')} AS total_amount_inr, count(DISTINCT date) AS active_months
FROM view GROUP BY ALL"""

DIVISION_REVENUE = VIEW_CTE + f"""
SELECT division, {_view_sum('total_amount_inr')} AS total_amount_inr, {_view_sum('sold_quantity')} AS sold_quantity
FROM view GROUP BY ALL"""

UNPRICED_FACTS = VIEW_CTE + f"""
SELECT product_code, CAST(year(date) AS INTEGER) AS year, count(*) AS rows, {_view_sum('sold_quantity')} AS sold_quantity
FROM view WHERE price_inr IS NULL GROUP BY ALL"""

RUNNING_CUSTOMER_REVENUE = VIEW_CTE + f""",
per AS (SELECT customer_code, date, coalesce({_view_sum('total_amount_inr')}, 0) AS revenue
        FROM view WHERE customer_code IS NOT NULL GROUP BY ALL)
SELECT customer_code, date, revenue,
       CAST(CASE WHEN date IS NULL THEN revenue
                 ELSE sum(CASE WHEN date IS NOT NULL THEN revenue END)
                        OVER (PARTITION BY customer_code ORDER BY date NULLS FIRST ROWS UNBOUNDED PRECEDING) END
            AS BIGINT) AS cumulative_revenue
FROM per"""

CHANNEL_REVENUE_ROLLUP = VIEW_CTE + " " + " UNION ALL ".join(
    f"""SELECT {lvl} AS level, {cols}, {_view_sum('total_amount_inr')} AS revenue,
       {_view_sum('sold_quantity')} AS sold_quantity FROM view GROUP BY {grp}"""
    for lvl, cols, grp in [
        (3, "market, platform, channel", "market, platform, channel"),
        (2, "market, platform, CAST(NULL AS VARCHAR) AS channel", "market, platform"),
        (1, "market, CAST(NULL AS VARCHAR) AS platform, CAST(NULL AS VARCHAR) AS channel", "market"),
        (0, "CAST(NULL AS VARCHAR) AS market, CAST(NULL AS VARCHAR) AS platform, CAST(NULL AS VARCHAR) AS channel",
         "()"),
    ]
)

MONTHLY_REVENUE_TREND = VIEW_CTE + f""",
per AS (SELECT date, {_view_sum('total_amount_inr')} AS revenue FROM view GROUP BY date)
SELECT a.date, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM per a LEFT JOIN per b ON b.date = a.date - INTERVAL 1 MONTH"""

_PRODUCT_REVENUE = f""",
prod_rev AS (
  SELECT product_code, any_value(division) AS division, any_value(product) AS product,
         {_view_sum('total_amount_inr')} AS revenue
  FROM view GROUP BY product_code HAVING sum(total_amount_inr) IS NOT NULL)
"""

TOP_PRODUCTS_PER_DIVISION = VIEW_CTE + _PRODUCT_REVENUE + """
SELECT division, rank, product_code, product, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY division ORDER BY revenue DESC, product_code) AS INTEGER) AS rank
  FROM prod_rev) WHERE rank <= 5"""

PRODUCT_REVENUE_SHARE = VIEW_CTE + _PRODUCT_REVENUE + """
SELECT division, product_code, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY division) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY division) END AS share
FROM prod_rev"""

CUSTOMER_REVENUE_RANK = VIEW_CTE + f""",
cust_rev AS (
  SELECT customer_code, any_value(market) AS market, any_value(customer) AS customer,
         {_view_sum('total_amount_inr')} AS revenue
  FROM view GROUP BY customer_code HAVING sum(total_amount_inr) IS NOT NULL)
SELECT customer_code, market, customer, revenue,
       CAST(rank() OVER (PARTITION BY market ORDER BY revenue DESC) AS INTEGER) AS rank
FROM cust_rev"""

QUARTERLY_DIVISION_PIVOT = VIEW_CTE + "SELECT division, " + ", ".join(
    _view_sum(f"CASE WHEN year_quarter = '{y}-Q{q}' THEN total_amount_inr END") + f" AS rev_{y}_q{q}"
    for y in (2024, 2025) for q in (1, 2, 3, 4)
) + " FROM view GROUP BY division"

REVENUE_BY_ORIGIN = VIEW_CTE + f"""
SELECT g.date, g.origin, {_view_sum('g.sold_quantity')} AS sold_quantity,
       {_view_sum('g.sold_quantity * p.price_inr')} AS revenue
FROM gold g LEFT JOIN dim_prices p ON p.product_code = g.product_code AND p.year = year(g.date)
GROUP BY ALL"""

UNKNOWN_CUSTOMER_FACTS = VIEW_CTE + f"""
SELECT origin, customer_code, count(*) AS rows, {_view_sum('sold_quantity')} AS sold_quantity
FROM gold g WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_code = g.customer_code)
GROUP BY ALL"""

CUSTOMERS_WITHOUT_ORDERS = VIEW_CTE + """
SELECT customer_code, customer, channel FROM dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM gold g WHERE g.customer_code = d.customer_code)"""

ENTRY_DIVISION_REVENUE = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}, {PRICES_CTE},
backfill_fact AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS date, product_code, customer_code,
         sum(quantity) AS sold_quantity
  FROM silver GROUP BY ALL)
SELECT d.division, CAST(sum(f.sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(sum(f.sold_quantity * p.price_inr) AS BIGINT) AS total_amount_inr
FROM backfill_fact f
LEFT JOIN child_dim_products d ON d.product_code = f.product_code
LEFT JOIN child_prices_yearly p ON p.product_code = f.product_code AND p.year = year(f.date)
GROUP BY ALL"""

# Dimension changes and price checks ---------------------------------------------------

CUSTOMER_UPSERT_CHANGES = f"""WITH {CUSTOMERS_CTE}
SELECT coalesce(c.customer_code, p.customer_code) AS customer_code,
       CASE WHEN p.customer_code IS NULL THEN 'insert' WHEN c.customer_code IS NULL THEN 'keep'
            WHEN p.customer IS DISTINCT FROM c.customer OR p.market IS DISTINCT FROM c.market
              OR p.platform IS DISTINCT FROM c.platform OR p.channel IS DISTINCT FROM c.channel THEN 'update'
            ELSE 'unchanged' END AS action,
       p.customer AS old_customer, c.customer AS new_customer
FROM parent_customers p FULL JOIN child_dim_customers c ON p.customer_code = c.customer_code"""

PRODUCT_UPSERT_CHANGES = f"""WITH {PRODUCTS_CTE}
SELECT coalesce(c.product_code, p.product_code) AS product_code,
       CASE WHEN p.product_code IS NULL THEN 'insert' WHEN c.product_code IS NULL THEN 'keep'
            WHEN p.division IS DISTINCT FROM c.division OR p.category IS DISTINCT FROM c.category
              OR p.product IS DISTINCT FROM c.product OR p.variant IS DISTINCT FROM c.variant THEN 'update'
            ELSE 'unchanged' END AS action
FROM parent_products p FULL JOIN child_dim_products c ON p.product_code = c.product_code"""

PRICE_UPSERT_CHANGES = f"""WITH {PRODUCTS_CTE}, {PRICES_CTE}
SELECT coalesce(c.product_code, p.product_code) AS product_code, coalesce(c.year, p.year) AS year,
       CASE WHEN p.product_code IS NULL THEN 'insert' WHEN c.product_code IS NULL THEN 'keep'
            WHEN p.price_inr IS DISTINCT FROM c.price_inr THEN 'update' ELSE 'unchanged' END AS action,
       p.price_inr AS old_price, c.price_inr AS new_price
FROM parent_prices p FULL JOIN child_prices_yearly c ON p.product_code = c.product_code AND p.year = c.year"""

PRICE_YEAR_CHANGES = f"""WITH {PRODUCTS_CTE}, {DIMS_CTE}
SELECT a.product_code, a.price_inr AS price_2024, b.price_inr AS price_2025,
       CASE WHEN a.price_inr <> 0 THEN (b.price_inr - a.price_inr) / a.price_inr END AS change
FROM dim_prices a JOIN dim_prices b ON a.product_code = b.product_code AND a.year = 2024 AND b.year = 2025"""

LATEST_PRICE_REFERENCE_MODE = f"""WITH {PRODUCTS_CTE}, {PRICES_CTE},
latest AS (SELECT year(month) AS y, max(month) AS month FROM kept GROUP BY 1)
SELECT product_code, CAST(year(k.month) AS INTEGER) AS year, price_inr FROM kept k JOIN latest USING (month)"""

PRICE_KEY_DEDUPE = f"""WITH {PRODUCTS_CTE}, {PRICES_CTE}
SELECT product_code, month, max(price_inr) AS price_inr FROM kept GROUP BY ALL"""

PRICE_PROFILE = f"""WITH {PRODUCTS_CTE}, {PRICES_CTE}
SELECT count(*) AS rows, avg(price_inr) AS mean, stddev_samp(price_inr) AS stddev,
       min(price_inr) AS min, max(price_inr) AS max FROM kept"""

# Order-line audits --------------------------------------------------------------------

MARKED_ORDER_LINES = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}
SELECT CASE WHEN ok_oid THEN oid ELSE 'INVALID' END AS order_id, order_placement_date,
       CASE WHEN ok_cid THEN cid ELSE 'INVALID' END AS customer_id,
       CASE WHEN ok_pid THEN tpid ELSE 'INVALID' END AS product_id,
       CASE WHEN ok_qty THEN qty ELSE 'INVALID' END AS order_qty, file_name
FROM t2"""

ORPHAN_ORDER_LINES = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}
SELECT tpid AS product_id, count(*) AS lines, count(DISTINCT file_name) AS files
FROM t2 WHERE ok_pid AND product_code IS NULL GROUP BY ALL"""

LOAD_RECONCILIATION = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE}
SELECT f.file_name,
       (SELECT count(DISTINCT file_modified) FROM order_lines o WHERE o.file_name = f.file_name) AS deliveries,
       (SELECT count(*) FROM first_lines x WHERE x.file_name = f.file_name) AS raw_rows,
       (SELECT count(*) FROM first_lines x WHERE x.file_name = f.file_name)
         - (SELECT count(*) FROM dedup_lines x WHERE x.file_name = f.file_name) AS duplicate_rows,
       (SELECT count(*) FROM t3 x WHERE x.file_name = f.file_name AND len(reasons) > 0) AS rejected_rows,
       (SELECT count(*) FROM silver x WHERE x.file_name = f.file_name) AS valid_rows
FROM (SELECT DISTINCT file_name FROM order_lines) f"""

STAGE_ROW_COUNTS = f"""WITH {PRODUCTS_CTE}, {FIRST_LINES_CTE}, {ORDERS_CTE},
rejected AS (SELECT order_id, order_placement_date, customer_id, product_id, order_qty, file_name, reasons
             FROM t3 WHERE len(reasons) > 0),
gold AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS date, product_code, customer_code,
                sum(quantity) AS sold_quantity FROM silver GROUP BY ALL)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS stage, (SELECT count(*) FROM {src}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {src})) AS distinct_rows"
    for name, src in [("bronze", "order_lines"), ("first_delivery", "first_lines"), ("deduplicated", "dedup_lines"),
                      ("valid", "silver"), ("rejected", "rejected"), ("gold", "gold")]
)

# Customer audits ----------------------------------------------------------------------

CITY_SPELLINGS_SEEN = f"""WITH {CUSTOMERS_CTE},
seen AS (SELECT trim(customer_id) AS tid, {_collapse('city')} AS city_text FROM cd)
SELECT s.city_text, count(DISTINCT s.tid) AS customers,
       CASE WHEN coalesce(any_value(m.city), s.city_text) IN (SELECT city FROM city_spellings)
            THEN coalesce(any_value(m.city), s.city_text) END AS mapped_city
FROM seen s LEFT JOIN city_spellings m ON m.spelling = s.city_text GROUP BY s.city_text"""

CUSTOMER_NAMES_MULTI_CITY = f"""WITH {CUSTOMERS_CTE}
SELECT name AS customer_name, count(DISTINCT city) AS cities, count(DISTINCT cid) AS customers
FROM cm WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT city) = 2"""

NAMES_WITH_CITY_GAPS = f"""WITH {CUSTOMERS_CTE}
SELECT name AS customer_name, count(DISTINCT CASE WHEN city IS NULL THEN cid END) AS missing
FROM cm WHERE name IS NOT NULL GROUP BY name
HAVING count(DISTINCT city) = 2 AND count(DISTINCT CASE WHEN city IS NULL THEN cid END) > 0"""

CUSTOMERS_SORTED_PREVIEW = f"""WITH {CUSTOMERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, CAST(cid AS BIGINT), city NULLS FIRST) AS INTEGER) AS position,
       CAST(cid AS BIGINT) AS customer_code, name AS customer_name, city
FROM cf ORDER BY position LIMIT 20"""

CUSTOMER_KEY_CONFLICTS = f"""WITH {CUSTOMERS_CTE},
versions AS (SELECT cid, count(*) AS versions FROM cf GROUP BY cid HAVING count(*) > 1)
SELECT CAST(cf.cid AS BIGINT) AS customer_code, cf.name AS customer_name, cf.city, v.versions
FROM cf JOIN versions v USING (cid)"""

PRODUCT_KEY_CONFLICTS = f"""WITH {PRODUCTS_CTE},
pv AS (SELECT DISTINCT v.product_id, v.product_code, d.division, v.category, v.product, v.variant
       FROM products_valid v LEFT JOIN category_divisions d ON d.category = v.category),
versions AS (SELECT product_id, count(*) AS versions FROM pv GROUP BY product_id HAVING count(*) > 1)
SELECT pv.*, v.versions FROM pv JOIN versions v USING (product_id)"""

CUSTOMER_REVENUE_RANK_DENSE = CUSTOMER_REVENUE_RANK.replace("rank() OVER", "dense_rank() OVER")

REVENUE_CHANGE_DRIVERS = VIEW_CTE + """,
units AS (
  SELECT product_code,
         CAST(coalesce(sum(sold_quantity) FILTER (year(date) = 2024), 0) AS BIGINT) AS quantity_2024,
         CAST(coalesce(sum(sold_quantity) FILTER (year(date) = 2025), 0) AS BIGINT) AS quantity_2025
  FROM gold WHERE year(date) IN (2024, 2025) GROUP BY product_code)
SELECT u.product_code, d.division, d.product, quantity_2024, quantity_2025,
       CASE WHEN b.price_inr IS NOT NULL THEN (quantity_2025 - quantity_2024) * a.price_inr END AS volume_effect,
       (b.price_inr - a.price_inr) * quantity_2025 AS price_effect
FROM units u LEFT JOIN dim_products d ON d.product_code = u.product_code
LEFT JOIN dim_prices a ON a.product_code = u.product_code AND a.year = 2024
LEFT JOIN dim_prices b ON b.product_code = u.product_code AND b.year = 2025"""

INCONSISTENT_ORDERS = GOLD_CTE + """,
order_dates AS (SELECT DISTINCT order_id, order_date FROM all_silver),
mirrored AS (
  SELECT DISTINCT a.order_id FROM order_dates a JOIN order_dates b
    ON a.order_id = b.order_id AND a.order_date <> b.order_date AND year(a.order_date) = year(b.order_date)
   AND month(a.order_date) = day(b.order_date) AND day(a.order_date) = month(b.order_date))
SELECT order_id, count(*) AS lines, count(DISTINCT customer_code) AS customers, count(DISTINCT order_date) AS dates,
       min(order_date) AS first_date, max(order_date) AS last_date,
       order_id IN (SELECT order_id FROM mirrored) AS swapped
FROM all_silver GROUP BY order_id HAVING count(DISTINCT customer_code) > 1 OR count(DISTINCT order_date) > 1"""

PRODUCTS_BOUGHT_TOGETHER = GOLD_CTE + """,
items AS (SELECT DISTINCT order_id, product_code FROM all_silver),
item_orders AS (SELECT product_code, count(*) AS n FROM items GROUP BY product_code),
pairs AS (
  SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS n
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_code < b.product_code GROUP BY ALL)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN item_orders a ON a.product_code = product_a JOIN item_orders b ON b.product_code = product_b"""

FACT_MONTH_REFRESH_LOG = GOLD_CTE + """,
steps AS (
  SELECT file_name, file_modified, row_number() OVER (ORDER BY file_modified, file_name) AS step
  FROM land_log WHERE status = 'loaded'),
fact_lines AS (
  SELECT 0 AS step, CAST(date_trunc('month', order_date) AS DATE) AS month, struct_pack(product_code, customer_code) AS g
  FROM silver
  UNION ALL
  SELECT step, CAST(date_trunc('month', order_date) AS DATE), struct_pack(product_code, customer_code)
  FROM inc_silver JOIN steps USING (file_name))
SELECT s.file_name, s.file_modified, l.month, count(*) AS batch_lines, count(DISTINCT l.g) AS touched_rows,
       (SELECT count(DISTINCT e.g) FROM fact_lines e WHERE e.month = l.month AND e.step <= s.step) AS rewritten_rows
FROM steps s JOIN fact_lines l USING (step) GROUP BY s.step, s.file_name, s.file_modified, l.month"""

RELEASE_QUARANTINED_ORDERS = GOLD_CTE + """,
released AS (
  SELECT CAST(date_trunc('month', odate) AS DATE) AS date, product_code, try_cast(cid AS BIGINT) AS customer_code,
         try_cast(regexp_extract(qty, '^([+-]?[0-9]+)', 1) AS BIGINT) AS quantity
  FROM (SELECT odate, product_code, cid, qty, oid, reasons FROM t3
        UNION ALL SELECT odate, product_code, cid, qty, oid, reasons FROM inc_t3)
  WHERE reasons = ['order_id'] AND length(oid) = 13 AND NOT regexp_matches(oid, '\\s')),
gained AS (
  SELECT date, product_code, customer_code, count(*) AS released_lines, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM released GROUP BY ALL)
SELECT g.date, g.product_code, g.customer_code, released_lines, f.sold_quantity AS before_quantity,
       coalesce(f.sold_quantity, 0) + g.quantity AS after_quantity
FROM gained g LEFT JOIN child_fact f
  ON f.date = g.date AND f.product_code = g.product_code AND f.customer_code IS NOT DISTINCT FROM g.customer_code"""

WITHDRAW_ORDER_FILES = GOLD_CTE + """,
disputed AS (
  SELECT file_name FROM order_lines GROUP BY file_name HAVING count(DISTINCT file_modified) > 1
  UNION SELECT file_name FROM landing_text GROUP BY file_name HAVING count(DISTINCT file_modified) > 1),
corrected AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS date, product_code, customer_code,
         CAST(sum(quantity) AS BIGINT) AS sold_quantity
  FROM all_silver WHERE file_name NOT IN (SELECT file_name FROM disputed) GROUP BY ALL)
SELECT f.date, f.product_code, f.customer_code, CASE WHEN c.date IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       f.sold_quantity AS before_quantity, c.sold_quantity AS after_quantity
FROM child_fact f LEFT JOIN corrected c
  ON f.date = c.date AND f.product_code = c.product_code AND f.customer_code IS NOT DISTINCT FROM c.customer_code
WHERE c.date IS NULL OR f.sold_quantity IS DISTINCT FROM c.sold_quantity"""

REVENUE_AT_MONTH_PRICE = GOLD_CTE + f""", {DIMS_CTE},
sold AS (SELECT date, product_code, CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity FROM child_fact GROUP BY ALL),
by_month AS (SELECT product_code, month, max(price_inr) AS price FROM kept GROUP BY ALL),
in_force AS (
  SELECT s.date, s.product_code, arg_max(m.price, m.month) AS month_price
  FROM sold s JOIN by_month m ON m.product_code = s.product_code AND m.month <= s.date AND m.price <> 0 GROUP BY ALL),
priced AS (
  SELECT s.*, f.month_price, p.price_inr AS year_price
  FROM sold s LEFT JOIN in_force f USING (date, product_code)
  LEFT JOIN dim_prices p ON p.product_code = s.product_code AND p.year = year(s.date))
SELECT *, sold_quantity * month_price AS month_revenue, sold_quantity * year_price AS year_revenue,
       sold_quantity * year_price - sold_quantity * month_price AS difference
FROM priced"""

REPAIR_PRODUCT_IDS = GOLD_CTE + """,
unknown AS (SELECT tpid, qty FROM t3 WHERE reasons = ['product_unknown']
            UNION ALL SELECT tpid, qty FROM inc_t3 WHERE reasons = ['product_unknown']),
corrupt AS (SELECT DISTINCT trim(product_id) AS id FROM child_products
            WHERE length(trim(product_id)) = 8 AND length(regexp_replace(trim(product_id), '[^0-9]', '', 'g')) = 7),
fits AS (SELECT c.id AS malformed_id, u.tpid AS product_id FROM corrupt c JOIN (SELECT DISTINCT tpid FROM unknown) u
         ON hamming(c.id, u.tpid) = 1),
pairs AS (SELECT * FROM fits QUALIFY count(*) OVER (PARTITION BY malformed_id) = 1
                                 AND count(*) OVER (PARTITION BY product_id) = 1)
SELECT malformed_id, product_id, sha256(product_id) AS product_code, count(*) AS released_lines,
       CAST(sum(try_cast(regexp_extract(qty, '^([+-]?[0-9]+)', 1) AS BIGINT)) AS BIGINT) AS released_quantity
FROM pairs JOIN unknown ON tpid = product_id GROUP BY ALL"""

ORACLE = {
    "revenue_at_month_price": REVENUE_AT_MONTH_PRICE,
    "repair_product_ids": REPAIR_PRODUCT_IDS,
    "customer_revenue_rank_dense": CUSTOMER_REVENUE_RANK_DENSE,
    "revenue_change_drivers": REVENUE_CHANGE_DRIVERS,
    "inconsistent_orders": INCONSISTENT_ORDERS,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "fact_month_refresh_log": FACT_MONTH_REFRESH_LOG,
    "release_quarantined_orders": RELEASE_QUARANTINED_ORDERS,
    "withdraw_order_files": WITHDRAW_ORDER_FILES,
    "silver_orders": SILVER_ORDERS,
    "order_quarantine": ORDER_QUARANTINE,
    "backfill_orders": BACKFILL_ORDERS,
    "date_format_audit": DATE_FORMAT_AUDIT,
    "build_dim_products": BUILD_DIM_PRODUCTS,
    "product_quarantine": PRODUCT_QUARANTINE,
    "build_dim_prices": BUILD_DIM_PRICES,
    "price_quarantine": PRICE_QUARANTINE,
    "build_dim_customers": BUILD_DIM_CUSTOMERS,
    "customer_city_review": CUSTOMER_CITY_REVIEW,
    "load_parent_fact": LOAD_PARENT_FACT,
    "stream_parent_fact": LOAD_PARENT_FACT,
    "dedupe_order_lines": DEDUPE_ORDER_LINES,
    "file_lineage_summary": FILE_LINEAGE_SUMMARY,
    "cross_file_copies": CROSS_FILE_COPIES,
    "redelivered_files": REDELIVERED_FILES,
    "ingest_landing_files": INGEST_LANDING_FILES,
    "malformed_landing_lines": MALFORMED_LANDING_LINES,
    "landing_file_log": LANDING_FILE_LOG,
    "increment_orders": INCREMENT_ORDERS,
    "gold_fact_orders": GOLD_FACT_ORDERS,
    "order_row_changes": ORDER_ROW_CHANGES,
    "stream_monthly_quantity": STREAM_MONTHLY_QUANTITY,
    "stream_order_rejects": STREAM_ORDER_REJECTS,
    "late_order_lines": LATE_ORDER_LINES,
    "order_basket_stats": ORDER_BASKET_STATS,
    "hot_customer_share": HOT_CUSTOMER_SHARE,
    "customer_cohorts": CUSTOMER_COHORTS,
    "product_month_quantity": PRODUCT_MONTH_QUANTITY,
    "sales_view": SALES_VIEW,
    "quarterly_sales": QUARTERLY_SALES,
    "category_performance": CATEGORY_PERFORMANCE,
    "customer_orders": CUSTOMER_ORDERS,
    "division_revenue": DIVISION_REVENUE,
    "unpriced_facts": UNPRICED_FACTS,
    "running_customer_revenue": RUNNING_CUSTOMER_REVENUE,
    "channel_revenue_rollup": CHANNEL_REVENUE_ROLLUP,
    "monthly_revenue_trend": MONTHLY_REVENUE_TREND,
    "top_products_per_division": TOP_PRODUCTS_PER_DIVISION,
    "product_revenue_share": PRODUCT_REVENUE_SHARE,
    "customer_revenue_rank": CUSTOMER_REVENUE_RANK,
    "quarterly_division_pivot": QUARTERLY_DIVISION_PIVOT,
    "revenue_by_origin": REVENUE_BY_ORIGIN,
    "unknown_customer_facts": UNKNOWN_CUSTOMER_FACTS,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS,
    "entry_division_revenue": ENTRY_DIVISION_REVENUE,
    "customer_upsert_changes": CUSTOMER_UPSERT_CHANGES,
    "product_upsert_changes": PRODUCT_UPSERT_CHANGES,
    "price_upsert_changes": PRICE_UPSERT_CHANGES,
    "price_year_changes": PRICE_YEAR_CHANGES,
    "latest_price_reference_mode": LATEST_PRICE_REFERENCE_MODE,
    "price_key_dedupe": PRICE_KEY_DEDUPE,
    "price_profile": PRICE_PROFILE,
    "marked_order_lines": MARKED_ORDER_LINES,
    "orphan_order_lines": ORPHAN_ORDER_LINES,
    "load_reconciliation": LOAD_RECONCILIATION,
    "stage_row_counts": STAGE_ROW_COUNTS,
    "city_spellings_seen": CITY_SPELLINGS_SEEN,
    "customer_names_multi_city": CUSTOMER_NAMES_MULTI_CITY,
    "names_with_city_gaps": NAMES_WITH_CITY_GAPS,
    "customers_sorted_preview": CUSTOMERS_SORTED_PREVIEW,
    "customer_key_conflicts": CUSTOMER_KEY_CONFLICTS,
    "product_key_conflicts": PRODUCT_KEY_CONFLICTS,
}


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    return dict(ORACLE)
