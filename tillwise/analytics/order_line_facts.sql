SELECT order_id, item_no, order_date, status, is_online, customer_id, industry, state, product_id, brand,
       product_line, quantity, line_revenue::DECIMAL(38, 2) AS revenue, line_margin::DECIMAL(38, 2) AS margin
FROM clean_lines
