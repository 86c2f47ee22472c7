list_filter(
    [@wall_clock($value)],
    lambda t: t BETWEEN TIMESTAMP '1677-09-21 00:12:43.145225' AND TIMESTAMP '2262-04-11 23:47:16.854775'
)[1]
