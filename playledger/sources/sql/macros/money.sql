CASE WHEN regexp_full_match(regexp_replace(@text($value), '[^0-9.-]', '', 'g'), '-?(\d+\.?\d*|\.\d+)')
    THEN try_cast(regexp_replace($value, '[^0-9.-]', '', 'g') AS DECIMAL(18, 4)) END
