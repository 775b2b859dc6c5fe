"""Alternative views to FINAL that reconcile user records across both sources."""
