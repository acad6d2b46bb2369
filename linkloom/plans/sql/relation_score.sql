SELECT id, name, coalesce(a.score, 0) AS score_1, coalesce(b.score, 0) AS score_2, score_1 + score_2 AS value
FROM forms LEFT JOIN category_scores a ON a.url = type_urls[1] LEFT JOIN category_scores b ON b.url = type_urls[2]
