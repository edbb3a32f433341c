-- Every institution's id and name.
SELECT id, name FROM institution_dim
