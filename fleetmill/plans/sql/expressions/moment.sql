[
    CASE WHEN year(parsed) BETWEEN 1678 AND 2261 THEN parsed END
    FOR parsed IN [try_strptime(
        regexp_extract(
            {{trimmed $cell}},
            '^(\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?)'
            || '( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?$'
        ),
        [
            '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S',
            '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S', '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'
        ]
    )]
][1]
