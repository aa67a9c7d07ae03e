-- include agg_sum_decimal
ORDER BY revenue DESC NULLS FIRST
