"""Reports on the catalog: counts, facets, keywords and source profiles."""
