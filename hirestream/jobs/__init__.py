"""Batch jobs that write to tables and topics. Each is safe to rerun after an interruption."""
