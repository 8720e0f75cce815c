"""The market catalogue: names, runners, start times and volumes parsed from API responses."""
