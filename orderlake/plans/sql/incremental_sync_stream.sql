-- Lines staged by the synchronisation: every line of a header dated from 2026-06-29.
SELECT l.DocEntry, l.LineNum, l.ItemCode, l.Dscription AS ItemDescription, l.Quantity, l.Price AS UnitPrice, l.LineTotal,
       TIMESTAMP '2026-06-30 12:00:00' AS ExtractedDate
FROM source_lines l WHERE l.DocEntry IN (SELECT DocEntry FROM source_headers WHERE DocDate >= TIMESTAMP '2026-06-29 00:00:00')
