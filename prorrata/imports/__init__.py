"""Ingestion of input files into the warehouse tables.

Every import validates its input once, then publishes the changed tables together with its log and
quarantine tables. Imports are idempotent: rerunning on the same files leaves the tables unchanged.
"""
