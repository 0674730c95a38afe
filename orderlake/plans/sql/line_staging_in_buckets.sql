-- Every line of a document once, stamped by the first of two runs that saw its header.
SELECT l.DocEntry, LineNum, ItemCode, Dscription AS ItemDescription, Quantity, Price AS UnitPrice, LineTotal,
       CASE WHEN DocDate < TIMESTAMP '2026-06-01 00:00:00' THEN TIMESTAMP '2026-06-01 00:00:00' ELSE TIMESTAMP '2026-06-30 12:00:00' END AS ExtractedDate
FROM (SELECT DISTINCT * FROM source_lines) l JOIN source_headers h ON h.DocEntry = l.DocEntry
