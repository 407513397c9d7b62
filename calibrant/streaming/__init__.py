"""Structured Streaming versions of the jobs.

Corrections and backdated records can arrive years late, so the streams use no watermarks and never
drop rows. The stored results are independent of arrival order, batch sizes and restarts.
"""
