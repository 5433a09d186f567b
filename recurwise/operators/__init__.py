"""DataFrame-to-DataFrame operators of the warehouse, reports and jobs."""
