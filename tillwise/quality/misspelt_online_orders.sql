WITH standards AS (
    SELECT status,
           first_value(status) OVER (PARTITION BY lower(trim(status, ' ')) ORDER BY count(*) DESC, status) AS standard
    FROM raw_orders
    GROUP BY status
)
SELECT order_date, count(*) FILTER (status = 'Approved') AS n_reported,
       count(*) FILTER (standard = 'Approved') AS n_standardized
FROM clean_orders JOIN standards USING (status)
WHERE is_online
GROUP BY order_date
HAVING n_reported <> n_standardized
