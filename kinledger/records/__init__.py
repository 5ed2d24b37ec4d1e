"""Business definitions shared by all datasets: current and live records, organizations, code lists and staff."""
