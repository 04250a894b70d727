WITH texts AS (SELECT mes, count(*) AS n_rows FROM work_orders WHERE mes IS NOT NULL GROUP BY mes)
SELECT mes, coalesce({{month_name word}}, {{whole_number mes}}) AS month, n_rows
FROM (SELECT *, regexp_extract(lower({{trimmed mes}}), '^([a-z]+)([\t-\r\x{85}\p{Z}]+\d{4})?$', 1) AS word FROM texts)
