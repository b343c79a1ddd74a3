"""Pseudonymization and masking for sharing tables without exposing sensitive values."""
