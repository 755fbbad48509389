"""Statistical models of ratings and kiosks, fitted on Spark aggregates."""
