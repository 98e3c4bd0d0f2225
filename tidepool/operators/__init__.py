"""DataFrame-to-DataFrame operators: statistics, audits, dedupe and row changes."""
