-- Stand-in records: one row per order with a customer and nation, twenty whole-number features and a synthetic code
WITH li AS (
  SELECT l_orderkey, count(*) AS n, sum(l_quantity) AS qty,
         min(l_quantity) AS qmin, max(l_quantity) AS qmax,
         max(l_discount) AS disc, max(l_tax) AS tax,
         max(l_extendedprice) AS pmax, min(l_extendedprice) AS pmin,
         count(CASE WHEN l_returnflag = 'R' THEN 1 END) AS n_ret,
         count(CASE WHEN l_linestatus = 'O' THEN 1 END) AS n_open
  FROM lineitem GROUP BY l_orderkey
), f AS (
  SELECT o_orderkey AS row_id,
         floor(o_totalprice / 10000) AS c0, floor(c_acctbal / 1000) AS c1,
         CAST(substr(o_orderpriority, 1, 1) AS INT) AS c2,
         CASE c_mktsegment WHEN 'AUTOMOBILE' THEN 0 WHEN 'BUILDING' THEN 1
              WHEN 'FURNITURE' THEN 2 WHEN 'HOUSEHOLD' THEN 3 ELSE 4 END AS c3,
         c_nationkey AS c4, year(o_orderdate) - 1995 AS c5,
         month(o_orderdate) AS c6, day(o_orderdate) AS c7,
         quarter(o_orderdate) AS c8, n_regionkey AS c9,
         coalesce(n, 0) AS c10, coalesce(qty, 0) AS c11,
         coalesce(qmin, 0) AS c12, coalesce(qmax, 0) AS c13,
         round(coalesce(disc, 0) * 100) AS c14, round(coalesce(tax, 0) * 100) AS c15,
         floor(coalesce(pmax, 0) / 10000) AS c16, floor(coalesce(pmin, 0) / 10000) AS c17,
         coalesce(n_ret, 0) AS c18, coalesce(n_open, 0) AS c19
  FROM orders
  JOIN customer ON o_custkey = c_custkey
  JOIN nation ON c_nationkey = n_nationkey
  LEFT JOIN li ON l_orderkey = o_orderkey
)
SELECT CAST(row_id AS BIGINT) AS row_id,
       CAST(c0 AS DOUBLE) AS c0, CAST(c1 AS DOUBLE) AS c1, CAST(c2 AS DOUBLE) AS c2, CAST(c3 AS DOUBLE) AS c3,
       CAST(c4 AS DOUBLE) AS c4, CAST(c5 AS DOUBLE) AS c5, CAST(c6 AS DOUBLE) AS c6, CAST(c7 AS DOUBLE) AS c7,
       CAST(c8 AS DOUBLE) AS c8, CAST(c9 AS DOUBLE) AS c9, CAST(c10 AS DOUBLE) AS c10, CAST(c11 AS DOUBLE) AS c11,
       CAST(c12 AS DOUBLE) AS c12, CAST(c13 AS DOUBLE) AS c13, CAST(c14 AS DOUBLE) AS c14, CAST(c15 AS DOUBLE) AS c15,
       CAST(c16 AS DOUBLE) AS c16, CAST(c17 AS DOUBLE) AS c17, CAST(c18 AS DOUBLE) AS c18, CAST(c19 AS DOUBLE) AS c19,
       CASE WHEN row_id % 97 = 96 THEN '22'
            WHEN (c0 + c1 + 2 * c10 > 14 * c2) <> (row_id % 20 = 7) THEN '21'
            ELSE '20' END AS label_code
FROM f
