SELECT * FROM {{publish_tables}}
