-- Profile names prefixed with a fixed label.
SELECT id, 'Name: ' || name AS label FROM person_profiles
