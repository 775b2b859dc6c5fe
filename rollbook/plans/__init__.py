"""Lazy DataFrame plans for the RAW (all cleansed records) and FINAL (adult users) layers."""
