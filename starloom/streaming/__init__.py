"""Structured Streaming jobs: warehouse and archive loads, hourly counts, resend removal, sessions."""
