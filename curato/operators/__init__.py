"""DataFrame-to-DataFrame operators: validation, cleaning, deduplication,
upserts, quality checks, quarantine, joins and profiles."""
