"""Exploratory analysis jobs over an export folder, with reference SQL.

Every ``*_SQL`` constant states the same result in plain SQL over tables
registered under their export names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import approx
from cartwise.operators import profiling as pf
from cartwise.operators.interactions import distinct_orders
from cartwise.operators.validation import validate_inputs as _validate
from cartwise.sources import schemas
from cartwise.sources.tables import basket_scan as _basket_scan
from cartwise.sources.tables import load_basket_tables
from cartwise.sources.tables import table_profile as _table_profile


def _tables(spark: SparkSession, base_dir: str):
    return load_basket_tables(spark, base_dir)


def _describe_sql(x: str) -> str:
    return (f"COUNT({x})::BIGINT AS count, AVG({x})::DOUBLE AS mean, STDDEV_SAMP({x}) AS std, "
            f"MIN({x})::DOUBLE AS min, QUANTILE_CONT({x}, 0.25) AS p25, "
            f"QUANTILE_CONT({x}, 0.5) AS p50, QUANTILE_CONT({x}, 0.75) AS p75, "
            f"MAX({x})::DOUBLE AS max")


# ---------------------------------------------------------------- table scans

def basket_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read per raw table (declared schemas, by-name binding)."""
    return _basket_scan(_tables(spark, base_dir))


BASKET_SCAN_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS row_count FROM {t}"
     for t in schemas.RAW_ORDER_TABLES]
    + ["SELECT 'order_products' AS table_name, ((SELECT COUNT(*) FROM order_products_prior) + "
       "(SELECT COUNT(*) FROM order_products_train))::BIGINT AS row_count"])


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table and column: declared type, rows, nulls and null share."""
    return _table_profile(_tables(spark, base_dir))


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, COUNT(*)::BIGINT AS rows, "
    f"(COUNT(*) - COUNT({f.name}))::BIGINT AS nulls, "
    f"(COUNT(*) - COUNT({f.name}))::DOUBLE / COUNT(*) AS null_share FROM {t}"
    for t in schemas.RAW_ORDER_TABLES for f in schemas.TABLES[t].fields)


def validate_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation report of required key columns (report-only mode)."""
    raw = {t: spark.read.parquet(f"{base_dir}/{t}.parquet")
           for t in ("basket_orders", "order_products_prior", "order_products_train")}
    return _validate(raw, report_only=True)


VALIDATE_INPUTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, TRUE AS present, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS valid FROM {t}"
    for t, cols in (("basket_orders", ("order_id", "user_id")),
                    ("order_products_prior", ("order_id", "product_id")),
                    ("order_products_train", ("order_id", "product_id")))
    for c in cols)


# ------------------------------------------------------------------ volumes

def dataset_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pf.dataset_volumes(t.orders, t.prior, t.products)


DATASET_VOLUMES_SQL = """
SELECT u.users, u.orders, p.products, l.lines,
       1 - l.lines::DOUBLE / (u.users * p.products) AS sparsity
FROM (SELECT COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(DISTINCT order_id)::BIGINT AS orders
      FROM basket_orders) u,
     (SELECT COUNT(DISTINCT product_id)::BIGINT AS products FROM products) p,
     (SELECT COUNT(*)::BIGINT AS lines FROM order_products_prior) l
"""


def orders_per_user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.orders_per_user_stats(_tables(spark, base_dir).orders)


ORDERS_PER_USER_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM basket_orders),
u AS (SELECT user_id, COUNT(*) AS n FROM o GROUP BY user_id)
SELECT {_describe_sql('n')},
       COUNT(*) FILTER (WHERE n >= 5)::BIGINT AS users_5plus,
       (COUNT(*) FILTER (WHERE n >= 5))::DOUBLE / COUNT(*) AS share_5plus
FROM u
"""


def basket_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.basket_size_stats(_tables(spark, base_dir).prior)


BASKET_SIZE_STATS_SQL = f"""
WITH b AS (SELECT order_id, COUNT(product_id) AS n FROM order_products_prior GROUP BY order_id)
SELECT {_describe_sql('n')} FROM b
"""


def histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Orders per shopper in equal-width bins."""
    per_user = pf.orders_per_user(_tables(spark, base_dir).orders)
    return pf.histogram(per_user, "orders", bins)


def _histogram_sql(values: str, bins: int) -> str:
    """Equal-width histogram of column ``x`` of the CTE body ``values``."""
    return f"""
WITH v AS ({values}),
r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM v),
e AS (SELECT b.range::INT AS bin, r.lo + b.range * ((r.hi - r.lo) / {bins}) AS lower,
             r.lo + (b.range + 1) * ((r.hi - r.lo) / {bins}) AS upper
      FROM range({bins}) b, r)
SELECT e.bin, e.lower, e.upper,
       (SELECT COUNT(*) FROM v WHERE v.x >= e.lower
          AND (v.x < e.upper OR e.bin = {bins - 1}))::BIGINT AS count
FROM e
"""


_ORDERS_PER_USER = ("SELECT COUNT(*)::DOUBLE AS x FROM (SELECT DISTINCT order_id, user_id "
                    "FROM basket_orders) GROUP BY user_id")
HISTOGRAM_SQL = _histogram_sql(_ORDERS_PER_USER, 50)


def orders_per_user_histogram_30(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per shopper, shoppers with at most 30 orders, 30 equal-width bins."""
    per_user = pf.orders_per_user(_tables(spark, base_dir).orders)
    return pf.histogram(per_user.where("orders <= 30"), "orders", 30)


ORDERS_PER_USER_HISTOGRAM_30_SQL = _histogram_sql(
    f"SELECT x FROM ({_ORDERS_PER_USER}) WHERE x <= 30", 30)


def basket_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """History basket sizes of at most 40 lines, 40 equal-width bins."""
    sizes = pf.basket_sizes(_tables(spark, base_dir).prior)
    return pf.histogram(sizes.where("basket_size <= 40"), "basket_size", 40)


BASKET_SIZE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT x FROM (SELECT COUNT(product_id)::DOUBLE AS x FROM order_products_prior "
    "GROUP BY order_id) WHERE x <= 40", 40)


def log_popularity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + purchases) per purchased product, 50 equal-width bins (the long tail)."""
    counts = pf.product_purchases(_tables(spark, base_dir).prior)
    return pf.histogram(counts.selectExpr("log1p(purchases) AS x"), "x", 50)


LOG_POPULARITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT LN(1 + COUNT(*)) AS x FROM order_products_prior WHERE product_id IS NOT NULL "
    "GROUP BY product_id", 50)


def order_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between consecutive orders (orders counted once), 30 equal-width bins."""
    gaps = distinct_orders(_tables(spark, base_dir).orders, "days_since_prior_order")
    return pf.histogram(gaps, "days_since_prior_order", 30)


ORDER_GAP_HISTOGRAM_SQL = _histogram_sql(
    "SELECT days_since_prior_order AS x FROM (SELECT DISTINCT * FROM basket_orders) "
    "WHERE days_since_prior_order IS NOT NULL", 30)


def global_reorder_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.global_reorder_rate(_tables(spark, base_dir).prior)


GLOBAL_REORDER_RATE_SQL = """
SELECT COUNT(*)::BIGINT AS lines, AVG(reordered::DOUBLE) AS reorder_rate FROM order_products_prior
"""


def product_reorder_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.product_reorder_rate(_tables(spark, base_dir).prior)


PRODUCT_REORDER_RATE_SQL = """
SELECT product_id, COUNT(*)::BIGINT AS total, SUM(reordered)::BIGINT AS reorders,
       SUM(reordered)::DOUBLE / COUNT(*) AS reorder_rate
FROM order_products_prior WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_reorder_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.product_reorder_stats(_tables(spark, base_dir).prior)


PRODUCT_REORDER_STATS_SQL = f"""
WITH r AS ({PRODUCT_REORDER_RATE_SQL})
SELECT {_describe_sql('reorder_rate')} FROM r
"""


def popularity_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.popularity_curve(_tables(spark, base_dir).prior)


POPULARITY_CURVE_SQL = """
WITH c AS (SELECT product_id, COUNT(*)::BIGINT AS purchases FROM order_products_prior
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, purchases,
       (ROW_NUMBER() OVER (ORDER BY purchases DESC, product_id) - 1)::BIGINT AS rank,
       LN(1 + purchases) AS log_purchases
FROM c
"""


def item_support_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.item_support_coverage(_tables(spark, base_dir).prior)


ITEM_SUPPORT_COVERAGE_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS purchases FROM order_products_prior
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT COUNT(*)::BIGINT AS products, COUNT(*) FILTER (WHERE purchases >= 5)::BIGINT AS products_5plus,
       (COUNT(*) FILTER (WHERE purchases >= 5))::DOUBLE / COUNT(*) AS share_5plus
FROM c
"""


def popularity_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.popularity_concentration(_tables(spark, base_dir).prior)


POPULARITY_CONCENTRATION_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS purchases FROM order_products_prior
           WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT purchases, ROW_NUMBER() OVER (ORDER BY purchases DESC, product_id) - 1 AS rk FROM c),
n AS (SELECT COUNT(*) AS n, FLOOR(COUNT(*) * 0.1)::BIGINT AS t, SUM(purchases) AS total FROM c)
SELECT n.n::BIGINT AS products, n.t AS top_products,
       CASE WHEN n.t = 0 THEN 0.0
            ELSE (SELECT SUM(purchases) FROM r WHERE rk < n.t)::DOUBLE / n.total END AS share
FROM n
"""


def orders_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.orders_by_weekday(_tables(spark, base_dir).orders)


ORDERS_BY_WEEKDAY_SQL = """
WITH o AS (SELECT DISTINCT * FROM basket_orders)
SELECT order_dow,
       (['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'])[order_dow + 1]
         AS day,
       COUNT(*)::BIGINT AS orders
FROM o GROUP BY order_dow
"""


def orders_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.orders_by_hour(_tables(spark, base_dir).orders)


ORDERS_BY_HOUR_SQL = """
WITH o AS (SELECT DISTINCT * FROM basket_orders)
SELECT order_hour_of_day, COUNT(*)::BIGINT AS orders FROM o GROUP BY order_hour_of_day
"""


def order_gap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.order_gap_stats(_tables(spark, base_dir).orders)


ORDER_GAP_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM basket_orders)
SELECT {_describe_sql('days_since_prior_order')},
       (COUNT(*) FILTER (WHERE days_since_prior_order <= 30))::DOUBLE
         / COUNT(days_since_prior_order) AS share_30,
       (COUNT(*) - COUNT(days_since_prior_order))::DOUBLE / COUNT(*) AS null_share
FROM o
"""


def catalog_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pf.catalog_enrich(t.prior, t.products, t.aisles, t.departments)


CATALOG_ENRICH_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, p.product_name,
       p.aisle_id, a.aisle, p.department_id, d.department
FROM order_products_prior l
JOIN products p ON l.product_id = p.product_id
JOIN aisles a ON p.aisle_id = a.aisle_id
JOIN departments d ON p.department_id = d.department_id
"""


def top_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pf.top_departments(t.prior, t.products, t.aisles, t.departments)


TOP_DEPARTMENTS_SQL = f"""
WITH e AS ({CATALOG_ENRICH_SQL}),
c AS (SELECT department, COUNT(*)::BIGINT AS lines FROM e GROUP BY department),
r AS (SELECT (ROW_NUMBER() OVER (ORDER BY lines DESC, department))::INT AS rank, department, lines
      FROM c)
SELECT rank, department, lines FROM r WHERE rank <= 15
"""


def user_diversity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pf.user_diversity_stats(t.prior, t.orders)


USER_DIVERSITY_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_id FROM basket_orders),
u AS (SELECT o.user_id, COUNT(DISTINCT l.product_id) AS n
      FROM order_products_prior l JOIN o USING (order_id) GROUP BY o.user_id)
SELECT {_describe_sql('n')}, (COUNT(*) FILTER (WHERE n >= 5))::DOUBLE / COUNT(*) AS share_5plus
FROM u
"""


def last_basket_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pf.last_basket_stats(t.train, t.orders)


LAST_BASKET_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_id FROM basket_orders),
u AS (SELECT o.user_id, COUNT(l.product_id) AS n
      FROM order_products_train l JOIN o USING (order_id) GROUP BY o.user_id),
s AS (SELECT {_describe_sql('n')} FROM u)
SELECT *, LEAST(20, p50) / p50 AS recall_ceiling_20 FROM s
"""


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.active_users(_tables(spark, base_dir).orders)


ACTIVE_USERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM basket_orders),
g AS (SELECT user_id,
             ARG_MAX(days_since_prior_order, order_number)
               FILTER (WHERE days_since_prior_order IS NOT NULL) AS last_gap
      FROM o GROUP BY user_id)
SELECT COUNT(*)::BIGINT AS users, COUNT(last_gap)::BIGINT AS users_with_gap,
       COUNT(*) FILTER (WHERE last_gap <= 30)::BIGINT AS active
FROM g
"""


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pf.dataset_summary(t.orders, t.prior, t.train, t.products)


DATASET_SUMMARY_SQL = f"""
SELECT v.users, v.products, v.lines, v.sparsity, s.users_5plus, s.share_5plus,
       c.products_5plus, c.share_5plus AS products_share_5plus, a.active, r.reorder_rate,
       p.share AS top10_share, b.p50 AS last_basket_median
FROM ({DATASET_VOLUMES_SQL}) v, ({ORDERS_PER_USER_STATS_SQL}) s, ({ITEM_SUPPORT_COVERAGE_SQL}) c,
     ({ACTIVE_USERS_SQL}) a, ({GLOBAL_REORDER_RATE_SQL}) r, ({POPULARITY_CONCENTRATION_SQL}) p,
     ({LAST_BASKET_STATS_SQL}) b
"""


# ------------------------------------------------------------- approximate

def approx_dataset_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return approx.approx_dataset_volumes(t.orders, t.prior, t.train)


def approx_basket_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_basket_size_quantiles(_tables(spark, base_dir).prior)


def approx_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_products(_tables(spark, base_dir).prior)
