"""Models that rank and cluster records for manual review."""
