-- Profiles per sex value, NULL being a group of its own.
SELECT sex, COUNT(*) AS n FROM person_profiles GROUP BY sex
