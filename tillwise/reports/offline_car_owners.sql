SELECT customer_id, full_name, segment
FROM clean_customer
WHERE owns_car AND segment <> 'Mass Customer'
  AND customer_id NOT IN (SELECT customer_id FROM clean_orders WHERE is_online AND year(order_date) = 2017)
