"""DataFrame operators: reports, KPIs, lookups, ingest, integrity, accounts and statistics."""
