WITH RECURSIVE people AS (
    SELECT customer_id, dob, nullif(lower(trim(full_name, ' ')), '') AS name,
           nullif(lower(trim(address, ' ')), '') AS address
    FROM clean_customer
), links AS (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM people a JOIN people b ON a.name = b.name
    WHERE a.dob = b.dob OR a.address = b.address
), reach AS (
    SELECT customer_id, customer_id AS reached FROM people
    UNION
    SELECT customer_id, target FROM reach JOIN links ON source = reached
), approved AS (
    SELECT customer_id AS reached, count(*) AS n FROM clean_orders WHERE status = 'Approved' GROUP BY customer_id
)
SELECT customer_id, min(reached) AS person_id, count(*) AS n_accounts, coalesce(sum(n), 0)::BIGINT AS n_orders
FROM reach LEFT JOIN approved USING (reached)
GROUP BY customer_id
