SELECT 'dim_channel' AS dimension, channel_code AS code, english_description, french_description FROM channels
UNION ALL SELECT 'dim_status', * FROM statuses
UNION ALL SELECT 'dim_payment_frequency', * FROM frequencies
