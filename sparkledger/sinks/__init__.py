"""Writers for reports, versioned ledgers and per-file CSV exports."""
