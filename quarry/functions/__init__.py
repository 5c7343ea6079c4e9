"""Column expressions shared by the jobs: text parsing, decimal arithmetic and dates."""
