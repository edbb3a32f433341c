-- Sum of extended price times quantity per return flag, 0.0 for a group without products.
SELECT l_returnflag, COALESCE(SUM(CAST(l_extendedprice AS DOUBLE) * CAST(l_quantity AS DOUBLE)), 0.0) AS sumproduct
FROM lineitem GROUP BY l_returnflag
