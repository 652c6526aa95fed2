"""Statistical models fitted on the hourly feed."""
