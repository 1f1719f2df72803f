"""Structured Streaming jobs. No watermarks are used, because late events must never be dropped."""
