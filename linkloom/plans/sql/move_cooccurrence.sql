WITH known AS (SELECT *, count(*) OVER (PARTITION BY move) AS n FROM (SELECT DISTINCT id, move FROM level_ups))
SELECT
    a.move AS move_a, b.move AS move_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT id) FROM known) / (a.n * b.n) AS lift
FROM known a JOIN known b ON a.id = b.id AND a.move < b.move
GROUP BY a.move, b.move, a.n, b.n
HAVING count(*) >= 2
