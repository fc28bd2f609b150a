"""Streaming jobs that keep the new shop's tables in sync while the legacy shop is still live.

Each ``follow_*`` function takes streaming DataFrames from any source and returns the running query. Each
``stream_*`` job replays whole legacy tables through one of them and returns the stored result.

Late data is never dropped, so there are no watermarks. Results are independent of arrival order and
micro-batch boundaries.
"""
