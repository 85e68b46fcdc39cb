"""DataFrame operators: validation and quarantine, deduplication, key resolution,
conforming, joins, rollups, upserts and change capture."""
