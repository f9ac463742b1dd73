"""Streaming jobs that incrementally update tables as filings and files arrive.

No watermarks are used, so late filings are never dropped. Each job processes the data added since
its last run and then stops, so it can be scheduled at any interval and resumed after any failure.
"""
