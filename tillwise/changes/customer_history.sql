WITH events AS (
    SELECT customer_id, NULL::TIMESTAMPTZ AS changed_at, true AS present, industry, segment, state FROM clean_customer
    UNION ALL
    SELECT customer_id, changed_at, op <> 'delete', industry, segment, state FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM events
    QUALIFY {present: present, industry: industry, segment: segment, state: state} IS DISTINCT FROM
        lag({present: present, industry: industry, segment: segment, state: state})
            OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)::INT AS version_no,
       industry, segment, state, changed_at AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to
FROM periods
WHERE present
