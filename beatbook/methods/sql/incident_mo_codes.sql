SELECT dr_no, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS mo_code
FROM (SELECT dr_no, string_split(mocodes, ' ') AS pieces FROM incidents)
