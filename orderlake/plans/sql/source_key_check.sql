-- NULL or repeated keys of the ERP extract and lines without a header.
SELECT 'source_headers' AS table_name, DocEntry, CAST(NULL AS INTEGER) AS LineNum,
       CASE WHEN DocEntry IS NULL THEN 'null_key' ELSE 'repeated_key' END AS issue, count(*) AS rows
FROM source_headers GROUP BY DocEntry HAVING DocEntry IS NULL OR count(*) > 1
UNION ALL
SELECT 'source_lines', DocEntry, LineNum,
       CASE WHEN DocEntry IS NULL OR LineNum IS NULL THEN 'null_key' ELSE 'repeated_key' END, count(*)
FROM source_lines GROUP BY DocEntry, LineNum HAVING DocEntry IS NULL OR LineNum IS NULL OR count(*) > 1
UNION ALL
SELECT 'source_lines', DocEntry, LineNum, 'orphan_line', count(*)
FROM source_lines l WHERE DocEntry IS NOT NULL AND NOT EXISTS (SELECT 1 FROM source_headers h WHERE h.DocEntry = l.DocEntry)
GROUP BY DocEntry, LineNum
