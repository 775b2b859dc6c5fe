"""Single-pass estimates and samples for profiling the sources with minimal shuffling."""
