WITH RECURSIVE dense AS (
    SELECT floor(256 * lat)::INT AS cell_y, floor(256 * lon)::INT AS cell_x, count(*) AS n
    FROM reports WHERE located GROUP BY 1, 2
    QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()
), reached AS (
    SELECT cell_y, cell_x, n, [cell_y, cell_x] AS origin, n AS origin_n FROM dense
    UNION
    SELECT dense.*, origin, origin_n
    FROM reached JOIN dense ON abs(dense.cell_y - reached.cell_y) <= 1 AND abs(dense.cell_x - reached.cell_x) <= 1
)
SELECT cell_y, cell_x, n, min(origin)[1] AS zone_y, min(origin)[2] AS zone_x,
    count(*) AS zone_cells, sum(origin_n)::BIGINT AS zone_n
FROM reached GROUP BY cell_y, cell_x, n
