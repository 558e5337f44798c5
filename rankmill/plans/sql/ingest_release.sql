WITH found AS (
    SELECT release_id, list(file_name ORDER BY file_name) AS names, list(actual_sha256 ORDER BY file_name) AS digests,
           sum(actual_records)::BIGINT AS lines
    FROM delivered_chunks
    GROUP BY release_id),
declared AS (
    SELECT release_id, list(file_name ORDER BY file_name) AS names, list(sha256 ORDER BY file_name) AS digests,
           bool_and(sha256 IS NOT NULL AND coalesce(file_name LIKE '%.jsonl', false)) AS is_complete
    FROM manifest_entries
    GROUP BY release_id)
SELECT release_id,
       CASE WHEN release_manifests.release_id IS NULL THEN 'no_manifest'
            WHEN is_complete IS NOT TRUE OR chunk_count != len(chunks) THEN 'bad_manifest'
            WHEN declared.names IS DISTINCT FROM found.names THEN 'chunk_mismatch'
            WHEN declared.digests != found.digests THEN 'checksum_mismatch'
            ELSE 'published' END AS status,
       coalesce(lines, 0) AS lines_found,
       if(status = 'published', lines, 0) AS lines_published
FROM release_manifests LEFT JOIN declared USING (release_id) FULL JOIN found USING (release_id)
