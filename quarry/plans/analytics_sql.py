"""Expected-result SQL for the exact warehouse analyses, written for DuckDB over the Parquet
tables registered as views under their file names. The tests compare each analysis with
its SQL."""

from __future__ import annotations

from quarry.plans.sql_parts import NET, half_up

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT o_custkey, count(*) AS order_count, min(o_orderdate) AS first_order, max(o_orderdate) AS last_order,
       CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS total_spend
FROM wh_orders GROUP BY o_custkey
"""

CUSTOMER_REVENUE_RANK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, o_custkey) AS INTEGER) AS rank, o_custkey, revenue, orders
FROM (SELECT o_custkey, CAST(sum({NET}) AS DECIMAL(38,4)) AS revenue, count(DISTINCT o_orderkey) AS orders
      FROM wh_lineitem JOIN wh_orders ON l_orderkey = o_orderkey GROUP BY o_custkey) per_customer
ORDER BY revenue DESC, o_custkey
LIMIT 100
"""

MONTHLY_REVENUE_RUNNING_SQL = f"""
SELECT month, revenue, CAST(sum(revenue) OVER (ORDER BY month) AS DECIMAL(38,4)) AS running_revenue
FROM (SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, CAST(sum({NET}) AS DECIMAL(38,4)) AS revenue
      FROM wh_lineitem JOIN wh_orders ON l_orderkey = o_orderkey GROUP BY 1) monthly
"""

NATION_TRADE_MATRIX_SQL = f"""
SELECT n1.n_name AS supp_nation, n2.n_name AS cust_nation, CAST(extract(year FROM l_shipdate) AS INTEGER) AS l_year,
       CAST(sum({NET}) AS DECIMAL(38,4)) AS revenue, count(*) AS lines
FROM wh_supplier, wh_lineitem, wh_orders, wh_customer, wh_nation n1, wh_nation n2
WHERE s_suppkey = l_suppkey AND o_orderkey = l_orderkey AND c_custkey = o_custkey
  AND s_nationkey = n1.n_nationkey AND c_nationkey = n2.n_nationkey
GROUP BY 1, 2, 3
"""

PART_COST_SPREAD_SQL = f"""
SELECT ps_partkey, count(DISTINCT ps_suppkey) AS suppliers, min(ps_supplycost) AS min_cost,
       max(ps_supplycost) AS max_cost,
       CAST({half_up("sum(CAST(ps_supplycost * 100 AS HUGEINT))", "count(*) * 100")} AS DECIMAL(19,6)) AS avg_cost
FROM partsupp GROUP BY ps_partkey
"""

REVENUE_ROLLUP_SQL = f"""
SELECT r_name, n_name, CAST(extract(year FROM o_orderdate) AS INTEGER) AS o_year,
       CAST(sum({NET}) AS DECIMAL(38,4)) AS revenue, count(*) AS lines
FROM wh_lineitem, wh_orders, wh_customer, wh_nation, wh_region
WHERE l_orderkey = o_orderkey AND o_custkey = c_custkey AND c_nationkey = n_nationkey AND n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, n_name, CAST(extract(year FROM o_orderdate) AS INTEGER))
"""

SUPPLIER_LATE_RATE_SQL = f"""
SELECT l_suppkey, count(*) AS lines,
       count(*) FILTER (WHERE l_receiptdate > l_commitdate) AS late_lines,
       {half_up("count(*) FILTER (WHERE l_receiptdate > l_commitdate)", "count(*)")} AS late_rate
FROM wh_lineitem GROUP BY l_suppkey
"""

SUPPLIER_REVENUE_RANK_SQL = f"""
SELECT n_name, CAST(rank AS INTEGER) AS rank, s_suppkey, s_name, revenue FROM (
  SELECT n_name, s_suppkey, s_name, revenue,
         row_number() OVER (PARTITION BY n_name ORDER BY revenue DESC, s_suppkey) AS rank
  FROM (SELECT n_name, s_suppkey, s_name, CAST(sum({NET}) AS DECIMAL(38,4)) AS revenue
        FROM wh_lineitem, wh_supplier, wh_nation
        WHERE l_suppkey = s_suppkey AND s_nationkey = n_nationkey
        GROUP BY n_name, s_suppkey, s_name) per_supplier) ranked
WHERE rank <= 5
"""

HEAVY_HITTER_SUPPLIERS_SQL = """
SELECT l_suppkey, count(*) AS lines FROM wh_lineitem GROUP BY l_suppkey
HAVING count(*) >= 0.01 * (SELECT count(*) FROM wh_lineitem)
"""

ORDERS_DEDUPE_SQL = "SELECT DISTINCT * FROM wh_orders"

ROWS_PER_SHIP_MONTH_SQL = """
SELECT CAST(extract(year FROM l_shipdate) AS INTEGER) AS ship_year, CAST(extract(month FROM l_shipdate) AS INTEGER) AS ship_month,
       count(*) AS rows
FROM wh_lineitem GROUP BY 1, 2
"""

# Lines loaded from text files, where NULL text is an empty field and comes back as ''.
LOADED_LINEITEM_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       coalesce(l_returnflag, ''), coalesce(l_linestatus, ''), l_shipdate, l_commitdate, l_receiptdate,
       coalesce(l_shipinstruct, ''), coalesce(l_shipmode, ''), coalesce(l_comment, '')
FROM wh_lineitem
"""

DAILY_REVENUE_SQL = f"""
SELECT l_shipdate, count(*) AS lines, CAST(sum({NET}) AS DECIMAL(38,4)) AS revenue FROM wh_lineitem GROUP BY l_shipdate
"""

LINEITEM_QUARANTINE_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER () AS row_id FROM wh_lineitem),
labelled AS (
  SELECT n.*,
    CASE
      WHEN l_orderkey IS NULL OR l_partkey IS NULL OR l_suppkey IS NULL OR l_linenumber IS NULL OR l_quantity IS NULL
        OR l_extendedprice IS NULL OR l_discount IS NULL OR l_tax IS NULL OR l_returnflag IS NULL OR l_linestatus IS NULL
        OR l_shipdate IS NULL OR l_commitdate IS NULL OR l_receiptdate IS NULL OR l_shipinstruct IS NULL
        OR l_shipmode IS NULL OR l_comment IS NULL THEN 'null_column'
      WHEN length(l_returnflag) > 1 OR length(l_linestatus) > 1 OR length(l_shipinstruct) > 25
        OR length(l_shipmode) > 10 OR length(l_comment) > 44 THEN 'too_long'
      WHEN NOT EXISTS (SELECT 1 FROM wh_orders o WHERE o.o_orderkey = n.l_orderkey) THEN 'orphan_order'
      WHEN NOT EXISTS (SELECT 1 FROM partsupp p WHERE p.ps_partkey = n.l_partkey AND p.ps_suppkey = n.l_suppkey)
        THEN 'orphan_partsupp'
      WHEN (SELECT count(*) FROM (SELECT DISTINCT * FROM wh_lineitem d
              WHERE d.l_orderkey = n.l_orderkey AND d.l_linenumber = n.l_linenumber) v) > 1 THEN 'key_conflict'
      WHEN row_number() OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice,
             l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct,
             l_shipmode, l_comment ORDER BY row_id) > 1 THEN 'repeated_row'
    END AS reason
  FROM numbered n)
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag,
       l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment, reason
FROM labelled WHERE reason IS NOT NULL
"""

ORDER_TOTAL_MISMATCH_SQL = f"""
SELECT o_orderkey, o_totalprice, line_total, coalesce(lines, 0) AS lines,
       CAST(o_totalprice - line_total AS DECIMAL(38,6)) AS difference
FROM wh_orders LEFT JOIN (
  SELECT l_orderkey, CAST(sum({NET} * (1 + l_tax)) AS DECIMAL(38,6)) AS line_total, count(*) AS lines
  FROM wh_lineitem GROUP BY l_orderkey) per_order ON o_orderkey = l_orderkey
WHERE line_total IS NULL OR abs(o_totalprice - line_total) > 0.01
"""
