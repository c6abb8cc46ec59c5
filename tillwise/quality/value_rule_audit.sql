SELECT 'order_outside_2017' AS rule_name, count(order_date) AS n_checked,
       count(*) FILTER (year(order_date) <> 2017) AS n_failed
FROM (SELECT DISTINCT * FROM raw_orders)
UNION ALL
SELECT 'order_without_items', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_order_items))
FROM (SELECT DISTINCT * FROM raw_orders)
UNION ALL
SELECT 'quantity_not_positive', count(quantity), count(*) FILTER (quantity <= 0)
FROM (SELECT DISTINCT * FROM raw_order_items)
UNION ALL
SELECT 'price_not_positive', count(list_price), count(*) FILTER (list_price <= 0)
FROM (SELECT DISTINCT * FROM raw_product)
UNION ALL
SELECT 'cost_above_price', count(list_price + standard_cost), count(*) FILTER (standard_cost > list_price)
FROM (SELECT DISTINCT * FROM raw_product)
UNION ALL
SELECT 'dob_implausible', count(dob), count(*) FILTER (dob <= DATE '1900-01-01' OR dob > DATE '2017-12-31')
FROM clean_customer
