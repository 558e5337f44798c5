SELECT date_trunc('hour', edited_at) AS hour_start, target_id, count(DISTINCT source_id) AS sources,
       count(DISTINCT edit_id) AS edits
FROM (SELECT *, article_id AS source_id, unnest(links) AS target_id FROM usable_edits WHERE NOT is_deleted)
ANTI JOIN wanted_links USING (source_id, target_id)
WHERE source_id != target_id
GROUP BY ALL
HAVING sources >= 5
