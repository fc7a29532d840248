"""Data quality checks and audits for source files, messages and the loaded star schema."""
