SELECT row_number() OVER (ORDER BY count(*) DESC, crime_type)::INT AS rank, crime_type, count(*) AS n
FROM reports WHERE crime_type IS NOT NULL
GROUP BY crime_type QUALIFY rank <= 10
