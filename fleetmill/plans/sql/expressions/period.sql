-- A list of the month and the year.
[
    CASE
        WHEN cell.dated IS NOT NULL THEN [month(cell.dated), year(cell.dated)]::INTEGER[]
        WHEN regexp_full_match(cell.plain, '\d\d?(\.\d{3,4}|/\d{4})')
            THEN regexp_extract_all(cell.plain, '\d+')::INTEGER[]
        WHEN regexp_full_match(cell.plain, '\d{4}-\d\d?') THEN list_reverse(string_split(cell.plain, '-'))::INTEGER[]
        WHEN {{month_name cell.word}} IS NOT NULL
            THEN [{{month_name cell.word}}, try_cast(regexp_extract(cell.plain, '\d+') AS INTEGER)]
        ELSE [{{whole_number cell.plain}}, NULL]
    END
    FOR cell IN [{
        'dated': {{moment $cell}},
        'plain': {{trimmed $cell}},
        'word': regexp_extract(lower({{trimmed $cell}}), '^([a-z]+)([\t-\r\x{85}\p{Z}]+\d{4})?$', 1)
    }]
][1]
