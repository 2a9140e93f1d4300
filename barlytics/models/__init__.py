"""Statistical models fitted on the indicators."""
