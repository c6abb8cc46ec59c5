SELECT customer_id, industry, job_title, (now() AT TIME ZONE 'UTC')::DATE AS as_of,
       year(age(as_of::TIMESTAMP, dob::TIMESTAMP))::INT AS age
FROM clean_customer
WHERE (industry = 'IT' AND job_title LIKE 'Senior%')
   OR (industry = 'Financial Services' AND job_title LIKE 'Lead%')
