"""Structured Streaming jobs that read from file sources.

None of the jobs sets a watermark. Trips arrive weeks late and some are dated years in the future,
so a watermark would drop valid rows. Instead, state is either bounded by the number of time windows
or stored in tables.
"""
