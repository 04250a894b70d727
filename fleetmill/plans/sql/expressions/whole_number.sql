[
    CASE WHEN whole = floor(whole) AND abs(whole) < 1e9 THEN try_cast(whole AS INTEGER) END
    FOR whole IN [{{number $cell}}]
][1]
