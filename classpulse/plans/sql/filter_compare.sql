-- Customers whose nation key exceeds 21.
SELECT c_custkey, c_name, c_nationkey FROM customer WHERE c_nationkey > 21
