"""Pipeline runs and the jobs that build, refresh and export dataset layers."""
