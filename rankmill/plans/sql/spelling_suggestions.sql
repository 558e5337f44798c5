WITH known AS (SELECT DISTINCT term AS suggestion, df AS suggestion_df FROM postings),
not_known AS (
    SELECT term, count(*) AS requests
    FROM (SELECT unnest(terms) AS term FROM distinct_requests JOIN tokenized_queries USING (query_text))
    ANTI JOIN known ON term = suggestion
    GROUP BY term),
near AS (SELECT term, known.* FROM not_known JOIN known ON levenshtein(term, suggestion) = 1)
SELECT * FROM not_known LEFT JOIN near USING (term)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY suggestion_df DESC, suggestion) = 1
