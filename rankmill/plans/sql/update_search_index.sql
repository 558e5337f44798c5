SELECT term, article_id, tf, df, tf * idf AS weight FROM edited_postings
