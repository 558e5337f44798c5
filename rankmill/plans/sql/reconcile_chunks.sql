WITH declared AS (
    SELECT *, count(*) OVER (PARTITION BY release_id, file_name) AS listings
    FROM manifest_entries
    WHERE file_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY release_id, file_name))
SELECT release_id, file_name, records AS declared_records, coalesce(actual_records, 0) AS actual_records, actual_sha256,
       CASE WHEN actual_sha256 IS NULL THEN 'missing'
            WHEN listings IS NULL THEN 'unlisted'
            WHEN listings > 1 THEN 'listed_twice'
            WHEN sha256 IS DISTINCT FROM actual_sha256 THEN 'checksum'
            WHEN records != actual_records THEN 'records'
            ELSE 'ok' END AS status
FROM declared FULL JOIN delivered_chunks USING (release_id, file_name)
