"""Service delivery metrics: caseloads, timeliness, attendance and provider performance."""
