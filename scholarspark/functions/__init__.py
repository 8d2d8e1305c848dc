"""Native column expressions used by the jobs (no Python row functions)."""
