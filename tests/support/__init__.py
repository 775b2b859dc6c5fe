"""Test data builders and single-machine reference implementations for checking results."""
