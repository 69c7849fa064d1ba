SELECT row_number() OVER (ORDER BY count(*) DESC, weapon)::INT AS rank, weapon, count(*) AS n
FROM reports WHERE weapon IS NOT NULL
GROUP BY weapon QUALIFY rank <= 10
