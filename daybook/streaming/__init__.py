"""Structured Streaming jobs that update the lake's tables as feed data arrives.

Each job's ``writer`` returns a ``DataStreamWriter`` checkpointed in the lake. Set a trigger and
start it; a restarted query resumes from its checkpoint without losing or duplicating rows.
"""
