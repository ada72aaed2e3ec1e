-- State codes through a lookup with a default.
SELECT c.ST_CASE, c.STATE, coalesce(sn.name, 'Unknown') AS label
FROM crash c LEFT JOIN {{state_names}} AS sn(code, name) ON c.STATE = sn.code
