"""Jobs that clean up the legacy data before the migration. They write new tables and never modify the source.

Rewritten tables keep their legacy names and schemas, so ``Overlay(Warehouse(spark, target), source)`` is a
complete source for any other job.
"""
