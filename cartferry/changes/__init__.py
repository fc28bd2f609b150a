"""Incremental jobs that process changes made in the legacy shop between the snapshot and the cut-over."""
