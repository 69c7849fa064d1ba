WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n_code
    FROM (SELECT id, unnest(codes) AS code FROM (SELECT row_number() OVER (ORDER BY codes) AS id, codes FROM reports))
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n, n / a.n_code AS confidence_ab, n / b.n_code AS confidence_ba,
    n * (SELECT count(DISTINCT id) FROM items) / (a.n_code * b.n_code) AS lift
FROM items AS a JOIN items AS b ON a.id = b.id AND a.code < b.code
GROUP BY a.code, b.code, a.n_code, b.n_code
