"""Batch jobs that read from and write to a lake. Each is safe to rerun after an interruption."""
