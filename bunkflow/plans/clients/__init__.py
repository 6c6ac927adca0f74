"""Client record maintenance: registration card deduplication and PII erasure."""
