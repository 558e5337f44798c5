WITH partners AS (
    SELECT one.target_id AS article_id, other.target_id AS related_id, count(*) AS cocitations
    FROM graph_links AS one JOIN graph_links AS other USING (source_id)
    WHERE one.target_id != other.target_id
    GROUP BY ALL)
SELECT article_id, (row_number() OVER (PARTITION BY article_id ORDER BY cocitations DESC, related_id))::INT AS position,
       related_id, cocitations
FROM partners
WHERE cocitations >= 2
QUALIFY position <= 5
