SELECT term, df, sum(tf)::BIGINT AS occurrences, idf FROM edited_postings GROUP BY ALL
