"""changestream: change-event analytics on Spark.

Ingests captured feeds of JSON change events into record tables (topics
stored as Parquet), keeps bot/non-bot, per-website and per-window counts with
explicit late and malformed-data handling, emits them as changelogs, and
maintains a replay-safe table of the latest document per id.  Operators are
DataFrame transformations that serve batch tables and Structured Streaming.
"""
