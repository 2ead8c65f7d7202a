WITH $cells
SELECT column_name, value AS raw_value, n, $token_of_value AS token,
       regexp_replace(
           regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g'), '[^\pL\pN_-]+', '_', 'g'
       ) AS file_token,
       count(*) OVER (PARTITION BY column_name, token) AS n_spellings
FROM (SELECT column_name, value, count(*) AS n FROM cells WHERE column_name IN ($text_names) AND value IS NOT NULL GROUP BY ALL)
