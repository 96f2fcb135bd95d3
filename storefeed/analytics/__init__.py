"""Sales and stock reports, and estimates for planning reads and exports."""
