WITH cells AS (
    SELECT *, count(*) OVER () AS n_cells, avg(n) OVER () AS mean, stddev_pop(n) OVER () AS sd
    FROM (
        SELECT floor(256 * lat)::INT AS cell_y, floor(256 * lon)::INT AS cell_x, count(*) AS n
        FROM reports WHERE located GROUP BY ALL
    )
), blocks AS (
    SELECT own.*, count(*)::INT AS block_cells, sum(near.n)::BIGINT AS block_n
    FROM cells AS own JOIN cells AS near
        ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1 AND abs(near.cell_x - own.cell_x) <= 1
    GROUP BY ALL
)
SELECT cell_y, cell_x, n, block_cells, block_n, (block_n - block_cells * mean)
    / nullif(sd * sqrt(block_cells * (n_cells - block_cells) / nullif(n_cells - 1, 0)), 0) AS z
FROM blocks
