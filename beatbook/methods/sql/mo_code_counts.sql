SELECT row_number() OVER (ORDER BY count(*) DESC, mo_code)::INT AS rank, mo_code, count(*) AS n
FROM (SELECT unnest(string_split(mocodes, ' ')) AS mo_code FROM incidents)
GROUP BY mo_code
