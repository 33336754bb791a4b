-- References between the order-processing tables, stated for each matching column, and the load order.
WITH RECURSIVE matches(child, col, parent, filled, lacking) AS (
  SELECT 'nation', 'n_regionkey', 'region', count(n_regionkey) > 0,
         count(*) FILTER (n_regionkey NOT IN (SELECT r_regionkey FROM region WHERE r_regionkey IS NOT NULL)) > 0 FROM nation
  UNION ALL SELECT 'customer', 'c_nationkey', 'nation', count(c_nationkey) > 0,
         count(*) FILTER (c_nationkey NOT IN (SELECT n_nationkey FROM nation WHERE n_nationkey IS NOT NULL)) > 0 FROM customer
  UNION ALL SELECT 'supplier', 's_nationkey', 'nation', count(s_nationkey) > 0,
         count(*) FILTER (s_nationkey NOT IN (SELECT n_nationkey FROM nation WHERE n_nationkey IS NOT NULL)) > 0 FROM supplier
  UNION ALL SELECT 'orders', 'o_custkey', 'customer', count(o_custkey) > 0,
         count(*) FILTER (o_custkey NOT IN (SELECT c_custkey FROM customer)) > 0 FROM orders
  UNION ALL SELECT 'lineitem', 'l_orderkey', 'orders', count(l_orderkey) > 0,
         count(*) FILTER (l_orderkey NOT IN (SELECT o_orderkey FROM orders)) > 0 FROM lineitem
  UNION ALL SELECT 'lineitem', 'l_partkey', 'part', count(l_partkey) > 0,
         count(*) FILTER (l_partkey NOT IN (SELECT p_partkey FROM part)) > 0 FROM lineitem
  UNION ALL SELECT 'lineitem', 'l_suppkey', 'supplier', count(l_suppkey) > 0,
         count(*) FILTER (l_suppkey NOT IN (SELECT s_suppkey FROM supplier)) > 0 FROM lineitem
), unique_keys(parent) AS (
  SELECT 'region' FROM region HAVING count(r_regionkey) = count(DISTINCT r_regionkey)
  UNION ALL SELECT 'nation' FROM nation HAVING count(n_nationkey) = count(DISTINCT n_nationkey)
  UNION ALL SELECT unnest(['customer', 'supplier', 'part', 'orders'])
), tables(t) AS (
  SELECT unnest(['region', 'nation', 'customer', 'supplier', 'part', 'orders', 'lineitem'])
), kept AS (SELECT * FROM matches WHERE parent IN (SELECT parent FROM unique_keys)),
steps(t, step) AS (
  SELECT t, 1 FROM tables
  UNION ALL SELECT k.child, s.step + 1 FROM steps s JOIN kept k ON k.parent = s.t AND k.filled AND NOT k.lacking
)
SELECT t AS table_name,
       coalesce((SELECT string_agg(DISTINCT parent, ',' ORDER BY parent) FROM kept WHERE child = t AND filled AND NOT lacking), '') AS parents,
       coalesce((SELECT string_agg(DISTINCT col, ',' ORDER BY col) FROM kept WHERE child = t AND lacking), '') AS broken,
       CAST((SELECT max(step) FROM steps WHERE steps.t = tables.t) AS INTEGER) AS load_step
FROM tables
