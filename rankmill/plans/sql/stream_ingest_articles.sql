SELECT file_name, count(article_id) AS valid_lines, count(*) - count(article_id) AS rejected_lines,
       coalesce(sum(len(links)), 0)::BIGINT AS link_entries, min(article_id) AS min_id, max(article_id) AS max_id
FROM article_lines LEFT JOIN valid_lines USING (line_id, file_name)
GROUP BY file_name
