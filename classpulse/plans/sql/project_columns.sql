-- Customer nation key plus one, squared and cubed as 64-bit integers.
SELECT c_custkey, c_name,
       CAST(c_nationkey AS BIGINT) + 1 AS next_nation,
       CAST(c_nationkey AS BIGINT) * c_nationkey AS nation_square,
       CAST(c_nationkey AS BIGINT) * c_nationkey * c_nationkey AS nation_cube
FROM customer
