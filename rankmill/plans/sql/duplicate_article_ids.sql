SELECT article_id, count(*) AS line_count, count(DISTINCT line_text) AS variants,
       count(DISTINCT file_name) AS file_count, min(line_id) AS first_line_id, max(line_id) AS kept_line_id
FROM valid_lines
GROUP BY article_id
HAVING count(*) > 1
