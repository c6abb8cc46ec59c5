SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_id) AS n_orders,
       count(item_no) AS n_items, coalesce(sum(quantity), 0)::BIGINT AS units
FROM clean_orders LEFT JOIN clean_items USING (order_id)
GROUP BY order_month
