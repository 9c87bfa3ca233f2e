"""Statistical models fitted to silver postings."""
