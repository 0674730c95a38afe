-- Orders with normalised status and the first quarantine reason.
SELECT o.OrderID, o.CustomerID, o.SalesRepID, o.OrderDate, o.PromisedDeliveryDate, o.ActualDeliveryDate,
       CASE WHEN o.OrderStatus IS NULL THEN NULL
            WHEN lower(trim(o.OrderStatus, E' \t\n\r\f\x0B')) = 'open' THEN 'Open'
            WHEN lower(trim(o.OrderStatus, E' \t\n\r\f\x0B')) = 'closed' THEN 'Closed'
            WHEN lower(trim(o.OrderStatus, E' \t\n\r\f\x0B')) = 'cancelled' THEN 'Cancelled'
            ELSE trim(o.OrderStatus, E' \t\n\r\f\x0B') END AS OrderStatus,
       o.TotalAmount,
       CASE WHEN o.CustomerID IS NULL THEN 'null_customer'
            WHEN c.CustomerID IS NULL THEN 'unknown_customer'
            WHEN o.OrderDate > TIMESTAMP '2026-06-30 12:00:00' THEN 'future_order'
            WHEN o.TotalAmount IS NULL THEN 'null_amount' END AS reason
FROM sales_orders o LEFT JOIN customers c ON o.CustomerID = c.CustomerID
