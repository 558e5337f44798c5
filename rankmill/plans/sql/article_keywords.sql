SELECT article_id,
       (row_number() OVER (PARTITION BY article_id ORDER BY printf('%.8e', weight)::DOUBLE DESC, term))::INT
           AS position,
       term, tf, weight
FROM postings
QUALIFY position <= 5
