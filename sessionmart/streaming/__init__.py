"""Structured Streaming jobs that keep bronze, silver, the fact table and the KPIs up to date.

Corrections can arrive arbitrarily late, so the jobs use no watermarks and persist their state in tables rather than in
the state store. Every micro-batch is idempotent, which gives exactly-once results across restarts.
"""
