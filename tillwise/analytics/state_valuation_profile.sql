SELECT state, count(*) AS n_customers, count(valuation) AS n_valued, avg(valuation)::DOUBLE AS mean_valuation,
       median(valuation::DOUBLE) AS median_valuation, stddev_pop(valuation) AS spread,
       count(*) FILTER (is_above) AS n_above_mean
FROM (
    SELECT state, valuation, valuation * count(valuation) OVER states > sum(valuation) OVER states AS is_above
    FROM clean_customer
    WINDOW states AS (PARTITION BY state)
)
GROUP BY state
