SELECT customer_id, industry, job_title, year(age(TIMESTAMP '2017-01-01', dob::TIMESTAMP))::INT AS age
FROM clean_customer
WHERE (industry = 'IT' AND job_title LIKE 'Senior%')
   OR (industry = 'Financial Services' AND job_title LIKE 'Lead%')
