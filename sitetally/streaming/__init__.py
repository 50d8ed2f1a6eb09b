"""Structured Streaming jobs that incrementally update results as ledger files arrive.

None of them uses a watermark: an invoice may be booked a year after its date and must still count.
"""
