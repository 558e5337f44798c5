WITH
-- DuckDB's parser also takes NaN, Infinity and trailing commas, so these are looked for outside the strings.
json_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) AND NOT regexp_matches(
                  regexp_replace(line_text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
              THEN line_text::JSON END AS document
    FROM article_lines),
json_fields AS (
    SELECT line_id, field.key, arg_max(field.type, field.id) AS type, arg_max_null(field.value, field.id) AS value
    FROM json_lines, json_each(document) AS field
    WHERE json_type(document) = 'OBJECT'
    GROUP BY ALL),
typed_fields AS (
    SELECT line_id, bool_or(key = 'id') AS has_id,
           max(try_cast(value::VARCHAR AS BIGINT)) FILTER (key = 'id' AND type LIKE '%BIGINT') AS article_id,
           coalesce(max(value ->> '$') FILTER (key = 'title' AND type = 'VARCHAR'), '') AS raw_title,
           coalesce(max(value ->> '$') FILTER (key = 'text' AND type = 'VARCHAR'), '') AS body,
           coalesce(max(value) FILTER (key = 'links' AND type = 'ARRAY') -> '$[*]', []) AS entries
    FROM json_fields
    GROUP BY line_id),
valid_lines AS (
    SELECT *, trim(regexp_replace(raw_title, '[\pZ\t-\r\x1c-\x1f\x{85}]+', ' ', 'g')) AS title,
           [try_cast(entry::VARCHAR AS BIGINT) FOR entry IN entries
            IF json_type(entry) LIKE '%BIGINT' AND try_cast(entry::VARCHAR AS BIGINT) IS NOT NULL] AS links
    FROM article_lines JOIN typed_fields USING (line_id)
    WHERE article_id IS NOT NULL),
articles AS (
    SELECT * FROM valid_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY article_id)),
ranked_articles AS (
    SELECT articles.*, coalesce(page_rank, 0) AS page_rank, page_rank IS NOT NULL AS has_rank
    FROM articles LEFT JOIN stored_ranks USING (article_id)),

-- The link graph.
wanted_links AS (
    SELECT DISTINCT article_id AS source_id, unnest(links) AS target_id FROM articles),
graph_links AS (
    SELECT * FROM wanted_links WHERE source_id != target_id AND target_id IN (SELECT article_id FROM articles)),
graph_nodes AS (
    SELECT article_id, title, page_rank, coalesce(targets, []) AS targets, coalesce(len(targets), 0) AS outdeg,
           coalesce(indeg, 0) AS indeg
    FROM ranked_articles
    LEFT JOIN (SELECT source_id, list(target_id ORDER BY target_id) AS targets FROM graph_links GROUP BY ALL)
           ON source_id = article_id
    LEFT JOIN (SELECT target_id, count(*) AS indeg FROM graph_links GROUP BY ALL) ON target_id = article_id),

-- Edits, requests, queries and grades.
usable_edits AS (
    SELECT DISTINCT edit_id, article_id, edited_at, coalesce(is_deleted, false) AS is_deleted,
           trim(regexp_replace(coalesce(title, ''), '[\pZ\t-\r\x1c-\x1f\x{85}]+', ' ', 'g')) AS title,
           coalesce(body, '') AS body, [link FOR link IN coalesce(links, []) IF link IS NOT NULL] AS links
    FROM article_edits
    WHERE article_id IS NOT NULL AND edited_at IS NOT NULL),
winning_edits AS (
    SELECT * FROM usable_edits
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited_articles AS (
    SELECT article_id, title, body, links, NULL::BIGINT AS edit_id
    FROM articles ANTI JOIN winning_edits USING (article_id)
    UNION ALL
    SELECT article_id, title, body, links, edit_id FROM winning_edits WHERE NOT is_deleted),
trimmed_queries AS (
    SELECT line_id,
           regexp_replace(line_text, '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g')
               AS query_text
    FROM query_lines),

-- Tokens. DuckDB's lower() would drop the dot that a capital I with a dot leaves behind.
tokenizer AS (
    SELECT string_split('a an and are as at be by for from in is it of on or that the to was with', ' ') AS stopwords),
tokenized_articles AS (
    SELECT *, list_filter(regexp_extract_all(lower(replace(body, chr(304), 'i ')), '[a-z]+(?:''[a-z]+)?'),
                          lambda word: length(word) > 1 AND NOT list_contains(stopwords, word)) AS tokens
    FROM ranked_articles, tokenizer),
tokenized_edited_articles AS (
    SELECT *, list_filter(regexp_extract_all(lower(replace(body, chr(304), 'i ')), '[a-z]+(?:''[a-z]+)?'),
                          lambda word: length(word) > 1 AND NOT list_contains(stopwords, word)) AS tokens
    FROM edited_articles, tokenizer),
tokenized_queries AS (
    SELECT query_text,
           list_filter(regexp_extract_all(lower(replace(query_text, chr(304), 'i ')), '[a-z]+(?:''[a-z]+)?'),
                       lambda word: length(word) > 1 AND NOT list_contains(stopwords, word)) AS tokens,
           list_sort(list_distinct(tokens)) AS terms
    FROM (SELECT query_text FROM trimmed_queries UNION SELECT query_text FROM search_requests
          UNION SELECT query_text FROM relevance_grades), tokenizer),
listed_queries AS (
    SELECT * FROM tokenized_queries SEMI JOIN trimmed_queries USING (query_text) WHERE query_text != ''),
distinct_requests AS (
    SELECT DISTINCT search_requests.*, coalesce(array_to_string(terms, ' '), '') AS query_key,
           coalesce(status_code = 200 AND isfinite(latency_ms) AND latency_ms >= 0, false) AS is_timed
    FROM search_requests LEFT JOIN tokenized_queries USING (query_text)),

-- The index before and after the edits, and the matches of every query.
term_counts AS (
    SELECT term, article_id, page_rank, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT article_id, page_rank, unnest(tokens) AS term FROM tokenized_articles)
    GROUP BY term, article_id, page_rank),
postings AS (
    SELECT *, ln(n / df) AS idf, tf * ln(n / df) AS weight FROM term_counts, (SELECT count(*) AS n FROM articles)),
edited_term_counts AS (
    SELECT term, article_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT article_id, unnest(tokens) AS term FROM tokenized_edited_articles)
    GROUP BY term, article_id),
edited_postings AS (
    SELECT *, ln(n / df) AS idf FROM edited_term_counts, (SELECT count(*) AS n FROM edited_articles)),
query_matches AS (
    SELECT query_text, article_id, sum(weight) AS text_score, page_rank * sum(weight) AS score
    FROM (SELECT query_text, len(terms) AS wanted, unnest(terms) AS term FROM tokenized_queries)
    JOIN postings USING (term)
    GROUP BY query_text, wanted, article_id, page_rank
    HAVING count(*) = wanted),
query_hits AS (
    SELECT *, (row_number() OVER (
               PARTITION BY query_text ORDER BY printf('%.8e', score)::DOUBLE DESC, article_id))::INT AS position
    FROM query_matches
    QUALIFY position <= 10),

-- Delivered chunks and their manifest entries.
delivered_chunks AS (
    SELECT release_id, file_name, count(*) AS actual_records,
           sha256(string_agg(line_text || chr(10), '' ORDER BY line_id)) AS actual_sha256
    FROM article_lines
    WHERE release_id IS NOT NULL
    GROUP BY ALL),
manifest_entries AS (
    SELECT release_id, place, coalesce(nullif(entry.file, ''), nullif(entry.name, '')) AS file_name,
           lower(entry.sha256) AS sha256, entry.records
    FROM (SELECT release_id, generate_subscripts(chunks, 1) AS place, unnest(chunks) AS entry FROM release_manifests))
