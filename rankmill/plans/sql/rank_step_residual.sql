WITH old AS (
    SELECT *, coalesce(page_rank / nullif(sum(page_rank) OVER (), 0), 1 / count(*) OVER ()) AS old_rank
    FROM graph_nodes),
shares AS (SELECT unnest(targets) AS target_id, 0.85 * old_rank / outdeg AS share FROM old),
passed AS (
    SELECT article_id, old_rank, (SELECT coalesce(sum(share), 0) FROM shares WHERE target_id = article_id) AS received
    FROM old),
stepped AS (SELECT *, received + (1 - sum(received) OVER ()) / count(*) OVER () AS new_rank FROM passed)
SELECT *, sum(abs(new_rank - old_rank)) OVER () AS delta FROM stepped
