"""Read-only reports on what the migration will reject, drop, change or leave inconsistent."""
