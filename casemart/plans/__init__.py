"""Jobs that write to the warehouse: loads, dimension maintenance, summaries and exports."""
