SELECT *, count(*) OVER (PARTITION BY orden) AS exported_rows
FROM work_orders
QUALIFY row_number() OVER (PARTITION BY orden ORDER BY loaded_at DESC) = 1
