"""Analyst-facing datasets: child episodes, referrals, visits, providers, incidents and billing."""
