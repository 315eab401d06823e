"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint under a caller-chosen folder and
writes each micro-batch's output under ``batch_id=<n>`` with overwrite, so a
micro-batch that is run again after a failure replaces its own earlier
output: nothing is lost or counted twice.
"""
