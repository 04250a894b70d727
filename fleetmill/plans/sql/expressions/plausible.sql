CASE WHEN year($cell) BETWEEN 2000 AND 2100 THEN $cell END
