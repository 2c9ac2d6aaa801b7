-- Salary history derived from orders: one row per customer and order date.
WITH o AS (SELECT o_custkey, o_orderdate::DATE AS d, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey
           WHERE o_orderdate IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY o_custkey, o_orderdate::DATE ORDER BY o_orderkey DESC) = 1)
SELECT (o_custkey + 10001)::BIGINT AS emp_no, (30000 + 100 * floor(o_totalprice / 500))::BIGINT AS salary, d AS from_date,
       coalesce(lead(d) OVER (PARTITION BY o_custkey ORDER BY d),
                CASE WHEN o_custkey % 10 = 7 THEN DATE '2001-12-01' ELSE DATE '9999-01-01' END) AS to_date
FROM o
