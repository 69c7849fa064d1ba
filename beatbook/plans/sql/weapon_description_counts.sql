SELECT row_number() OVER (ORDER BY count(*) DESC, weapon_desc)::INT AS rank, weapon_desc, count(*) AS n
FROM incidents WHERE weapon_desc IS NOT NULL
GROUP BY weapon_desc QUALIFY rank <= 10
