"""Full-text search: indexing, matching and result ranking."""
