"""Structured Streaming jobs: ingest ratings, keep running totals and current locations,
answer search forms and refresh recommendations as data arrives.

Every job writes through ``foreachBatch`` into ``batch_id=N`` folders with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it; together with the checkpoint this gives each job
exactly-once results across stops and restarts.
"""
