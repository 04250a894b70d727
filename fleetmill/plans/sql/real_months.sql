SELECT *, try(make_date(year, month, 1)) AS periodo
FROM {{monthly_fact}}
WHERE year BETWEEN 2000 AND 2100 AND month BETWEEN 1 AND 12
