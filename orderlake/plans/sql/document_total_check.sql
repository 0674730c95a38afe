-- ERP documents whose total differs from the sum of their lines.
WITH l AS (SELECT DocEntry, count(*) AS lines, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS lines_total FROM source_lines GROUP BY DocEntry)
SELECT h.DocEntry, h.DocTotal, l.lines, l.lines_total, CAST(h.DocTotal - l.lines_total AS DECIMAL(38,6)) AS difference
FROM source_headers h JOIN l ON h.DocEntry = l.DocEntry WHERE h.DocTotal IS DISTINCT FROM l.lines_total
