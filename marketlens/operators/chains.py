"""Heads of blocking chains, found by breadth-first search expressed as DataFrame joins.

The search starts at the heads and goes to the sessions that wait.  Each round joins the newest
``(sample, blocked session, head, depth)`` rows with the edges to those that wait on the blocked
session and removes pairs already reached, so every pair is kept once, at its fewest edges, and
nothing but result rows is ever stored.  Rounds stop when nothing new is reached; the number of
rounds is the longest shortest path, not the number of sessions.  Every round's frontier is
checkpointed to the shared checkpoint folder, which keeps the plan shallow and lets a lost
executor recompute at most one round.  The search is keyed by (sample, session), so a large
sample is spread over the cluster like any other join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

SAMPLE = ["server_id", "sample_ts"]


def root_blockers(edges: DataFrame) -> DataFrame:
    """For every blocked session, the sessions at the head of its blocking chain.

    ``edges`` has ``server_id, sample_ts, blocked_pid, blocking_pid`` (blockers present in the
    same sample).  A root is a session reachable from the blocked one that waits on no
    present blocker; ``depth`` is the fewest edges to it.  A blocked session from which no
    root can be reached (it only reaches cycles) gets one row with NULL root and depth.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(*SAMPLE, "blocked_pid", "blocking_pid").distinct().checkpoint()
    blocked = e.select(*SAMPLE, "blocked_pid").distinct()
    newest = (
        e.join(blocked.withColumnRenamed("blocked_pid", "blocking_pid"), [*SAMPLE, "blocking_pid"], "left_anti")
        .select(*SAMPLE, "blocked_pid", F.col("blocking_pid").alias("root_pid"), F.lit(1).alias("depth"))
        .checkpoint()
    )
    levels = [newest]
    while not newest.isEmpty():
        step = e.join(newest.withColumnRenamed("blocked_pid", "blocking_pid"), [*SAMPLE, "blocking_pid"]).select(
            *SAMPLE, "blocked_pid", "root_pid", (F.col("depth") + 1).alias("depth")
        )
        seen = reduce(DataFrame.unionByName, levels)
        newest = step.join(seen, [*SAMPLE, "blocked_pid", "root_pid"], "left_anti").distinct().checkpoint()
        levels.append(newest)
    # a blocked session that reaches no head keeps one row
    return blocked.join(reduce(DataFrame.unionByName, levels), [*SAMPLE, "blocked_pid"], "left")
