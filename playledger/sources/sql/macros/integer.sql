-- Moves the decimal point within the digits, so that no precision is lost.
list_transform(
    [regexp_extract($value, '^ *([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))? *$', ['sign', 'whole', 'fraction', 'power'])],
    lambda n: list_transform(
        [len(n.whole) - len(rtrim(n.whole || n.fraction, '0')) + if(n.power = '', 0, try_cast(n.power AS INTEGER))],
        lambda zeros: CASE
            WHEN n.whole || n.fraction = '' THEN NULL
            WHEN trim(n.whole || n.fraction, '0') = '' THEN 0
            WHEN zeros BETWEEN 0 AND 18
                THEN try_cast(n.sign || trim(n.whole || n.fraction, '0') || repeat('0', zeros) AS BIGINT)
        END
    )[1]
)[1]
