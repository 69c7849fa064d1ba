SELECT row_number() OVER (ORDER BY count(*) DESC, mo_code)::INT AS rank, mo_code, count(*) AS n
FROM (SELECT unnest(string_split(fields[11], ' ')) AS mo_code FROM records WHERE NOT big)
GROUP BY mo_code
