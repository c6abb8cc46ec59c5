WITH deciding AS (
    SELECT o.order_id, o.customer_id, u.op, u.industry, u.segment
    FROM raw_orders o
    LEFT JOIN customer_updates u ON u.customer_id = o.customer_id AND u.changed_at <= o.recorded_at
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1
)
SELECT d.order_id, d.customer_id, coalesce(d.op <> 'delete', c.customer_id IS NOT NULL) AS has_profile,
       CASE WHEN d.op IS NULL THEN c.industry WHEN d.op <> 'delete' THEN d.industry END AS industry,
       CASE WHEN d.op IS NULL THEN c.segment WHEN d.op <> 'delete' THEN d.segment END AS segment
FROM deciding d LEFT JOIN clean_customer c ON c.customer_id = d.customer_id
