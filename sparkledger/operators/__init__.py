"""DataFrame -> DataFrame operators: account reports, ledgers, audits, profiles, overlap."""
