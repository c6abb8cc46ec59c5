-- levenshtein() counts bytes here, so each pair's code points are first renamed to single bytes.
WITH people AS (
    SELECT customer_id, dob, state, regexp_extract_all(lower(trim(full_name, ' ')), '(?s).') AS letters
    FROM clean_customer
    WHERE trim(full_name, ' ') <> ''
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.letters AS letters_a, b.letters AS letters_b,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b ON a.dob = b.dob AND a.state = b.state AND a.customer_id < b.customer_id
)
SELECT customer_a, customer_b,
       levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
       )::INT AS edits
FROM pairs
WHERE edits <= 2
