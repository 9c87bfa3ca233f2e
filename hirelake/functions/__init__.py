"""Row-level column expressions for type casting, extraction, pay and dates."""
