"""Structured Streaming jobs over arriving schedule snapshots.

``ingest`` keeps, per game, the best settled home-side snapshot seen so far in
streaming state and writes a signed changelog: when a better (earlier-fetched)
snapshot of a game arrives, the old row is retracted (sign -1) and the new one
inserted (sign +1).  Downstream streams sum signed contributions, so their
results stay exact whatever the arrival order and however the rows are split
into micro-batches.
"""
