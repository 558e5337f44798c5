WITH records AS (
    SELECT outdeg, concat(article_id, chr(9), outdeg, chr(9), array_to_string(targets, ',')) AS record,
           ('0x' || left(sha256(record), 15))::BIGINT AS hash
    FROM graph_nodes)
SELECT count(*) AS nodes, coalesce(sum(outdeg), 0)::BIGINT AS edges, coalesce(bit_xor(hash), 0) AS hash_xor,
       coalesce(sum(hash) % (1::BIGINT << 60), 0)::BIGINT AS hash_sum
FROM records
