SELECT orden, loaded_at, strip_accents(texto) AS texto FROM work_orders
