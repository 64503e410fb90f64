"""Column expressions: tag value tests, display text, zones, time ranges, literals."""
