$cell / CASE
    WHEN count(DISTINCT $cell) FILTER (split = 'train') OVER () > 1
        THEN stddev_pop($cell) FILTER (split = 'train') OVER ()
    ELSE 1
END
