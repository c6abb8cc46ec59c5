SELECT product_id, brand, list_price, max(order_date) AS last_sold
FROM clean_products
LEFT JOIN (SELECT product_id, order_date FROM clean_lines WHERE status = 'Approved' AND quantity > 0) USING (product_id)
GROUP BY product_id, brand, list_price
HAVING count(*) FILTER (year(order_date) = 2017) = 0
