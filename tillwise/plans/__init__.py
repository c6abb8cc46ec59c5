"""Multi-step batch jobs that load, clean and publish tables."""
