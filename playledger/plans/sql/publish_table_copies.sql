SELECT unnest(['csv', 'parquet']) AS format, * FROM (SELECT DISTINCT * FROM registrations)
