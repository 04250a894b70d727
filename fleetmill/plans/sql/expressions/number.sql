[
    CASE WHEN isfinite(parsed) THEN parsed END
    FOR parsed IN [try_cast(regexp_extract({{trimmed $cell}}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)]
][1]
