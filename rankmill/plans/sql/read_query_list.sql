SELECT query_text, min(line_id) AS first_line_id, row_number() OVER (ORDER BY min(line_id)) AS query_no,
       count(*) AS line_count, terms
FROM listed_queries JOIN trimmed_queries USING (query_text)
GROUP BY query_text, terms
