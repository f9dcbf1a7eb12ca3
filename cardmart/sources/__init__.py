"""Sources: raw-table readers, JSON-lines scans and the loan-payload fetcher."""
