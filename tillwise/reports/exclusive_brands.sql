SELECT brand FROM clean_lines WHERE industry = 'Financial Services'
EXCEPT
SELECT brand FROM clean_lines WHERE industry = 'IT'
ORDER BY brand NULLS LAST
