-- Every document of either table: its header, number and total of its lines, and what it lacks.
WITH l AS (SELECT DocEntry, count(*) AS lines, sum(LineTotal) AS lines_total FROM source_lines GROUP BY DocEntry)
SELECT coalesce(h.DocEntry, l.DocEntry) AS DocEntry, CardCode, DocDate, DocTotal, coalesce(lines, 0) AS lines,
       CAST(lines_total AS DECIMAL(38,6)) AS lines_total,
       CASE WHEN h.DocEntry IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines' ELSE 'complete' END AS state
FROM source_headers h FULL JOIN l ON l.DocEntry = h.DocEntry
