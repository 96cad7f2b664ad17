-- Categories within two edits of one with five times as many master rows.
WITH listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
categories AS (
    SELECT category, count(*) AS master_rows, trim(regexp_replace(
        translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
    ), ' ') AS plain
    FROM listings WHERE category IS NOT NULL GROUP BY category
),
-- levenshtein counts bytes, so every character in use is first given a single byte of its own.
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code), '' ORDER BY code) AS codes
    FROM (
        SELECT letter, row_number() OVER ()::INT AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(plain, '(?s).')) AS letter FROM categories)
    )
),
coded AS (SELECT *, translate(plain, letters, codes) AS coded FROM categories, alphabet)
SELECT a.category, a.master_rows, b.category AS usual_category,
    levenshtein(a.coded, b.coded)::INT AS distance
FROM coded a JOIN coded b ON b.master_rows >= 5 * a.master_rows
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY a.category ORDER BY distance, b.master_rows DESC, b.category) = 1
