WITH latest AS (
    SELECT * FROM customer_updates
    WHERE changed_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), year_end AS (
    SELECT * FROM clean_customer ANTI JOIN latest USING (customer_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, op, changed_at) FROM latest WHERE op <> 'delete'
)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'added' WHEN b.customer_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN a.industry IS DISTINCT FROM b.industry THEN 'industry' END,
           CASE WHEN a.job_title IS DISTINCT FROM b.job_title THEN 'job_title' END,
           CASE WHEN a.dob IS DISTINCT FROM b.dob THEN 'dob' END,
           CASE WHEN a.segment IS DISTINCT FROM b.segment THEN 'segment' END,
           CASE WHEN a.owns_car IS DISTINCT FROM b.owns_car THEN 'owns_car' END,
           CASE WHEN a.state IS DISTINCT FROM b.state THEN 'state' END,
           CASE WHEN a.valuation IS DISTINCT FROM b.valuation THEN 'valuation' END,
           CASE WHEN a.full_name IS DISTINCT FROM b.full_name THEN 'full_name' END,
           CASE WHEN a.address IS DISTINCT FROM b.address THEN 'address' END
       ) END AS changed_columns
FROM clean_customer a FULL JOIN year_end b ON a.customer_id = b.customer_id
WHERE changed_columns IS DISTINCT FROM ''
