SELECT term, df, sum(tf)::BIGINT AS occurrences, max(tf) AS max_tf, idf FROM postings GROUP BY ALL
