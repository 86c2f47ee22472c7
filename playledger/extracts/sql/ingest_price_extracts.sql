SELECT record_id, plan_id, payment_frequency_code, cost_amount, english_description
FROM (
    SELECT record_id, @integer(field['plan_id']) AS plan_id, @money(field['cost_amount']) AS cost_amount,
        field[list_filter(
            ['payment_frequency_code', 'payment_frequency', 'payment_freq_code', 'frequency_code'], lambda c: c IN names
        )[1]] AS payment_frequency_code
    FROM good_records WHERE source_name = 'plan_price'
) LEFT JOIN frequencies USING (payment_frequency_code)
