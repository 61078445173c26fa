"""DataFrame operators: envelopes, merges, frames, feeds, scans and graphs."""
