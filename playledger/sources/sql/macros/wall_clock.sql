CASE
    WHEN @time_form($value) = 7 THEN try_strptime($value, '%d-%b-%Y')
    WHEN @time_form($value) = 9 THEN try_strptime($value, '%m/%y')
    WHEN @time_form($value) IS NOT NULL THEN try_strptime(
        regexp_replace(regexp_replace($value, '(\d)T([\d:.]+).*', '\1 \2'), '(\.\d{6})\d+', '\1'),
        -- Forms 1 to 6; form 8 has been rewritten as one of them.
        ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%m/%d/%Y', '%m/%d/%Y %H:%M']
    )
END
