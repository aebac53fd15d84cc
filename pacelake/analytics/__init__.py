"""Analytics beyond the dashboard: GPS tracks, best efforts, places, duplicate detection and community metrics."""
