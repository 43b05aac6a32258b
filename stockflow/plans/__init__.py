"""Reports, quality checks, dimensions and table writers over the refined tables."""
