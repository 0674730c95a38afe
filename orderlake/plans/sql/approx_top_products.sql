-- The ten products on most order lines (ties by product id), with their line counts.
SELECT ProductID, count(*) AS lines_est FROM order_details WHERE ProductID IS NOT NULL
GROUP BY ProductID ORDER BY lines_est DESC, ProductID LIMIT 10
