SELECT time_bucket(INTERVAL 6 HOURS, entered) - slides_back * INTERVAL 6 HOURS AS window_start, count(*) AS n_rows,
       count(*) FILTER (customer_id IS NULL OR order_date IS NULL OR status IS NULL OR is_online IS NULL)
           AS n_incomplete,
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM raw_customer)) AS n_dangling,
       count(*) FILTER (entered::DATE > order_date) AS n_late
FROM (SELECT *, recorded_at AT TIME ZONE 'UTC' AS entered, unnest([0, 1, 2, 3]) AS slides_back FROM raw_orders)
GROUP BY window_start
