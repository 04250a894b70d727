CASE WHEN $cell BETWEEN 100 AND 999 THEN $cell * 10 ELSE $cell END::INTEGER
