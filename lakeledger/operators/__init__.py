"""DataFrame operators: enrichment, reports, customer analytics, quality and storage."""
