"""DataFrame operators: extracts, conformance, loads, reports, quality, lineage, generators."""
