SELECT row_number() OVER (ORDER BY count(*) DESC, weapon_used_cd)::INT AS rank, weapon_used_cd, count(*) AS n
FROM incidents WHERE weapon_used_cd IS NOT NULL
GROUP BY weapon_used_cd QUALIFY rank <= 10
