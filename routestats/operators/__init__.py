"""DataFrame operators: filters, route flattening, rollups, report views, checks and run logs."""
