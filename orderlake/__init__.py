"""Order analytics on Spark: delivery and sales reports, ERP staging, a BI mart,
table history, access analytics and data-quality checks as DataFrame jobs."""
