CASE
    WHEN $cell IN ('enero', 'ene', 'january', 'jan') THEN 1
    WHEN $cell IN ('febrero', 'feb', 'february') THEN 2
    WHEN $cell IN ('marzo', 'mar', 'march') THEN 3
    WHEN $cell IN ('abril', 'abr', 'april', 'apr') THEN 4
    WHEN $cell IN ('mayo', 'may') THEN 5
    WHEN $cell IN ('junio', 'jun', 'june') THEN 6
    WHEN $cell IN ('julio', 'jul', 'july') THEN 7
    WHEN $cell IN ('agosto', 'ago', 'august', 'aug') THEN 8
    WHEN $cell IN ('septiembre', 'sep', 'september', 'sept') THEN 9
    WHEN $cell IN ('octubre', 'oct', 'october') THEN 10
    WHEN $cell IN ('noviembre', 'nov', 'november') THEN 11
    WHEN $cell IN ('diciembre', 'dic', 'december', 'dec') THEN 12
END
