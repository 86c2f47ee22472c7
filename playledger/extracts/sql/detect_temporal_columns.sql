SELECT source_name, column_name, count(*) AS records, count(*) - count(value) AS missing, count(moment) AS parsed,
    count(value) - count(moment) AS lost, min(moment) AS earliest, max(moment) AS latest
FROM (
    SELECT *, @time(value) AS moment
    FROM (SELECT source_name, unnest(map_keys(field)) AS column_name, unnest(map_values(field)) AS value FROM good_records)
    WHERE regexp_matches(column_name, 'date|time|expiry')
)
GROUP BY ALL
