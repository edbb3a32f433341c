-- Teacher profiles' ids and names.
SELECT id, name FROM person_profiles WHERE kind = 'teacher'
