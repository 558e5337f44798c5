WITH shares AS (
    SELECT article_id AS source_id, unnest(targets) AS target_id, 0.85 * page_rank / outdeg AS share FROM graph_nodes)
SELECT target_id AS article_id,
       (row_number() OVER (
           PARTITION BY target_id ORDER BY printf('%.8e', share)::DOUBLE DESC, source_id))::INT AS position,
       source_id, share, share / nullif(sum(share) OVER (PARTITION BY target_id), 0) AS fraction
FROM shares
QUALIFY position <= 5
