-- On-time delivery detail, 2026-01-01..2026-06-30, run time 2026-06-30 12:00.
SELECT o.OrderID, o.CustomerID, c.CustomerName, o.OrderDate, o.PromisedDeliveryDate, o.ActualDeliveryDate,
       CASE WHEN o.ActualDeliveryDate IS NULL AND o.PromisedDeliveryDate < TIMESTAMP '2026-06-30 12:00:00' THEN 'Late'
            WHEN o.ActualDeliveryDate IS NULL THEN 'Pending'
            WHEN o.ActualDeliveryDate <= o.PromisedDeliveryDate THEN 'On-Time'
            ELSE 'Late' END AS DeliveryStatus,
       CAST(date_diff('day', CAST(o.PromisedDeliveryDate AS DATE),
            CAST(coalesce(o.ActualDeliveryDate, TIMESTAMP '2026-06-30 12:00:00') AS DATE)) AS INTEGER) AS DaysVariance,
       o.TotalAmount,
       CASE WHEN o.ActualDeliveryDate IS NOT NULL AND o.ActualDeliveryDate <= o.PromisedDeliveryDate THEN 1 ELSE 0 END AS IsOnTime
FROM sales_orders o JOIN customers c ON o.CustomerID = c.CustomerID
WHERE o.OrderDate BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
