-- Full copy of the orders table labelled with the run date.
SELECT *, '20260630' AS snapshot FROM sales_orders
