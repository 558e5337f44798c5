WITH hits AS (SELECT * FROM query_hits JOIN listed_queries USING (query_text)),
texts AS (
    SELECT article_id, regexp_extract_all(body, '[^\pZ\t-\r\x1c-\x1f\x{85}]+') AS words
    FROM articles SEMI JOIN hits USING (article_id)),
word_tokens AS (
    SELECT article_id, place,
           unnest(regexp_extract_all(lower(replace(word, chr(304), 'i ')), '[a-z]+(?:''[a-z]+)?')) AS term
    FROM (SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
shown AS (
    SELECT query_text, position, article_id, place, term, unnest(range(greatest(place - 19, 1), place + 1)) AS first_word
    FROM (SELECT query_text, position, article_id, unnest(terms) AS term FROM hits)
    JOIN word_tokens USING (article_id, term)),
best AS (
    SELECT query_text, position, article_id, first_word, count(DISTINCT term) AS terms_shown
    FROM shown
    GROUP BY query_text, position, article_id, first_word
    QUALIFY row_number() OVER (
        PARTITION BY query_text, position ORDER BY terms_shown DESC, count(DISTINCT place) DESC, first_word) = 1)
SELECT query_text, position, article_id, first_word::INT AS first_word, terms_shown::INT AS terms_shown,
       array_to_string(words[first_word:first_word + 19], ' ') AS snippet
FROM best JOIN texts USING (article_id)
