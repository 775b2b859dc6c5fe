"""Parse job logs from multiple installations into tables of stages, runs and outages."""
