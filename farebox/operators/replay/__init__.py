"""Replay a backlog of interleaved request kinds in batches rather than row by row.

Most dependencies between kinds are one-directional: stations depend on zones, journeys on
travelers, and bills on nearly everything. Each kind is therefore applied by its batch operator in
dependency order. For point-in-time correctness, each request sees only what existed at its own seq.
"""

from farebox.operators.replay.backlog import replay_backlog

__all__ = ["replay_backlog"]
