"""DataFrame operators: record hygiene, keyed scans, as-of lookups, changelogs."""
