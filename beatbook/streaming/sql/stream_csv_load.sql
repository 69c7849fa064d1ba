SELECT file_name, line_no, fields[1] AS id,
    year(occurred)::INT AS year, month(occurred)::INT AS month, day(occurred)::INT AS day, hour,
    fields[10] AS crime_type, age, coalesce(fields[13], 'X') AS sex, coalesce(fields[18], 'None') AS weapon
FROM records WHERE big
