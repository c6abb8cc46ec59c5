WITH approved AS (
    SELECT * FROM clean_orders WHERE status = 'Approved' AND year(order_date) = 2017
), people AS (
    SELECT CASE WHEN dob <= DATE '2017-01-01' THEN year(age(TIMESTAMP '2017-01-01', dob::TIMESTAMP)) // 10 * 10 END::INT
               AS age_band,
           segment, owns_car, customer_id IN (SELECT customer_id FROM approved) AS bought,
           customer_id IN (SELECT customer_id FROM approved WHERE is_online) AS bought_online
    FROM clean_customer
)
SELECT grouping(age_band, segment, owns_car)::INT AS totalled, age_band, segment, owns_car, count(*) AS n_customers,
       count(*) FILTER (bought) AS n_buyers, count(*) FILTER (bought_online) AS n_online_buyers
FROM people
GROUP BY CUBE (age_band, segment, owns_car)
HAVING count(*) > 0
