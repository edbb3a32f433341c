-- Event values converted from Celsius to Fahrenheit.
SELECT event_id, value, value * 9.0 / 5.0 + 32.0 AS fahrenheit FROM events
