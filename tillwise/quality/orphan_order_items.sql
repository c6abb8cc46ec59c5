SELECT DISTINCT order_id, item_no, product_id, quantity
FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
