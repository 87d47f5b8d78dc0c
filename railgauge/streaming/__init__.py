"""Structured Streaming jobs that keep warehouse tables up to date.

Most of these jobs accept arbitrarily late data, so a watermark could never evict their state. They
therefore keep state in day-partitioned tables instead of the state store: each micro-batch appends
its summary exactly once and then recomputes only the affected hours. The work per batch does not
grow with the history, and a restart needs only the checkpoint and those tables.
"""
