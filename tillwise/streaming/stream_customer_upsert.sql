WITH latest AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM clean_customer ANTI JOIN latest USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at) FROM latest WHERE op <> 'delete'
