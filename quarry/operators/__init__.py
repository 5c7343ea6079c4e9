"""DataFrame operators: trip cleaning, validation, de-duplication, upserts and top-k."""
