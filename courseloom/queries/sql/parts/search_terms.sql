WITH words AS (
    SELECT * EXCLUDE (text),
           unnest(regexp_extract_all(strip_accents(lower(text)), '[\pL\pN_]+')) AS word
    FROM $1
)
SELECT words.* EXCLUDE (word), coalesce(stem, word) AS term
FROM words ANTI JOIN stop_words USING (word) LEFT JOIN word_stems USING (word)
