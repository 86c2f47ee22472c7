SELECT record_id, list_position(names, column_name) AS position, column_name, field[column_name] AS value
FROM (SELECT *, unnest(names) AS column_name FROM good_records)
