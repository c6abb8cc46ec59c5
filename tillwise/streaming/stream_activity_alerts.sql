SELECT customer_id, industry, order_id, recorded_at AT TIME ZONE 'UTC' AS recorded_at
FROM clean_orders JOIN clean_customer USING (customer_id)
WHERE status = 'Approved' AND industry IN ('IT', 'Health')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY clean_orders.recorded_at, order_id) = 8
