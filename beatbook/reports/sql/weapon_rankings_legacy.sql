SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY n DESC, weapon)::INT AS rank, weapon, n
FROM (
    SELECT if(big, 'description', 'code') AS ranking, string_split(raw_line, ',')[if(big, 18, 17)] AS weapon,
        count(*) AS n
    FROM lines WHERE weapon IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 11
