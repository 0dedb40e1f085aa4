"""Batch jobs. Each reads its inputs, updates a lake and reports the results.

All jobs are idempotent: rerunning after an interruption at any point produces the same tables.
"""
