"""DataFrame operators: validation, enrichment, extremes, summaries, audits and geocoding."""
