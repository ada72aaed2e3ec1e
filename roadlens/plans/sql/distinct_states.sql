-- Distinct decoded state names.
SELECT DISTINCT State FROM {{crash_facts}} f
