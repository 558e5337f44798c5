WITH offered AS (
    SELECT trim(regexp_replace(lower(replace(query_text, chr(304), 'i' || chr(775))),
                               '[\pZ\t-\r\x1c-\x1f\x{85}]+', ' ', 'g')) AS completion,
           count(DISTINCT client_id) AS clients, count(*) AS requests
    FROM distinct_requests SEMI JOIN query_matches USING (query_text)
    GROUP BY completion
    HAVING clients >= 2)
SELECT prefix, (row_number() OVER (
                PARTITION BY prefix ORDER BY clients DESC, requests DESC, completion))::INT AS position,
       completion, clients, requests
FROM (SELECT *, left(completion, unnest(range(1, length(completion) + 1))) AS prefix FROM offered)
QUALIFY position <= 5
