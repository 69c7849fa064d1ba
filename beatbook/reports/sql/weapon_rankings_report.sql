SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY n DESC, weapon)::INT AS rank, weapon, n,
    weapon || ', ' || n AS line
FROM (
    SELECT if(big, 'description', 'code') AS ranking, fields[if(big, 18, 17)] AS weapon, count(*) AS n
    FROM records WHERE weapon IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
