"""End-to-end jobs: staging, curated graph, rankings and working papers."""
