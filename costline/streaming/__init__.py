"""Structured Streaming jobs that incrementally update tables as reports and corrections arrive.

Late cost reports must never be dropped, so no job sets a watermark. Instead, state is
kept small per key and stored on disk in the RocksDB state store.
"""
