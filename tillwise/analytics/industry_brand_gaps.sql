WITH brands AS (
    SELECT industry, list(DISTINCT brand) AS bought
    FROM clean_lines
    WHERE industry IS NOT NULL AND brand IS NOT NULL
    GROUP BY industry
)
SELECT a.industry, b.industry AS other_industry, len(list_intersect(a.bought, b.bought)) AS n_shared,
       len(a.bought) - n_shared AS n_exclusive
FROM brands a JOIN brands b ON a.industry <> b.industry
