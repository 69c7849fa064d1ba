SELECT row_number() OVER (ORDER BY count(*), area)::INT AS rank, area, count(*) AS n
FROM incidents WHERE area IS NOT NULL
GROUP BY area QUALIFY rank <= 10
