SELECT order_id, customer_id, order_date, count(item_no) AS n_items, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM raw_orders ANTI JOIN raw_customer USING (customer_id))
LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
GROUP BY order_id, customer_id, order_date
