SELECT term, count(*) AS postings, min(article_id) AS min_id, max(article_id) AS max_id,
       sum(printed_weight) AS weight_sum, max(printed_rank * printed_weight) AS best_score
FROM (SELECT *, printf('%.9e', weight)::DOUBLE AS printed_weight, printf('%.12e', page_rank)::DOUBLE AS printed_rank
      FROM postings)
GROUP BY term
