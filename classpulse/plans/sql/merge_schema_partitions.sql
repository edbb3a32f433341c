-- Customer nation keys with the square under key 1 and the cube under key 2, the other column NULL.
SELECT c_custkey, CAST(c_nationkey AS BIGINT) AS value,
       CAST(c_nationkey AS BIGINT) * c_nationkey AS square, CAST(NULL AS BIGINT) AS cube, 1 AS key
FROM customer
UNION ALL
SELECT c_custkey, CAST(c_nationkey AS BIGINT) AS value,
       CAST(NULL AS BIGINT) AS square, CAST(c_nationkey AS BIGINT) * c_nationkey * c_nationkey AS cube, 2 AS key
FROM customer
