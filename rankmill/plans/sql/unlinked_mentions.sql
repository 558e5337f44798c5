WITH titles AS (
    SELECT article_id AS target_id,
           list_filter(regexp_extract_all(lower(replace(title, chr(304), 'i ')), '[a-z]+(?:''[a-z]+)?'),
                       lambda word: length(word) > 1 AND NOT list_contains(stopwords, word)) AS tokens
    FROM articles, tokenizer),
title_words AS (
    SELECT target_id, len(tokens) AS wanted, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS step
    FROM (SELECT * FROM titles QUALIFY count(*) OVER (PARTITION BY tokens) = 1)),
words AS (
    SELECT article_id AS source_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM tokenized_articles),
starts AS (
    SELECT source_id, target_id FROM words JOIN title_words USING (word)
    GROUP BY source_id, target_id, wanted, place - step
    HAVING count(*) = wanted)
SELECT source_id, target_id, count(*) AS mentions
FROM starts ANTI JOIN graph_links USING (source_id, target_id)
WHERE source_id != target_id
GROUP BY ALL
