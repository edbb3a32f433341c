-- Customers whose nation key lies between 13 and 19, both included.
SELECT c_custkey, c_name, c_nationkey FROM customer WHERE c_nationkey BETWEEN 13 AND 19
