nullif(upper({{trimmed $cell}}), '')
