[
    CASE
        WHEN len(runs) = 0
            THEN regexp_replace(upper(strip_accents(coalesce($cell, ''))), '[\t-\r\x{85}\p{Z}_-]', '', 'g')
        WHEN list_max([length(run) FOR run IN runs]) < 3 THEN array_to_string(runs, '')
        ELSE list_reduce(runs, lambda best, run: CASE WHEN length(run) > length(best) THEN run ELSE best END)
    END
    FOR runs IN [regexp_extract_all(upper(strip_accents(coalesce($cell, ''))), '[A-Z0-9]+')]
][1]
