"""Blocking-chain heads against a brute-force search.  Sessions are made up for the test."""

from __future__ import annotations

from collections import deque
from datetime import datetime

from marketlens.operators.chains import root_blockers
from marketlens.plans.workload import blocking_edges, blocking_pairs

T = datetime(2019, 10, 1, 12, 0)


def _sessions(spark):
    # pid: blockers.  1 -> 2 -> 3 (root); 4 -> 2 and 5 (5 root); 6 <-> 7 cycle; 8 -> 6 (cycle only);
    # 9 -> 99 (absent); 10 -> 3 listed twice.  One row repeated.
    blocks = {1: [2], 2: [3], 3: [], 4: [2, 5], 5: [], 6: [7], 7: [6], 8: [6], 9: [99], 10: [3, 3]}
    rows = [(T, "srv", pid, "shop", "u", "app", "active", T, f"q{pid}", None, None, b, 100)
            for pid, b in blocks.items()]
    rows.append(rows[0])
    ddl = ("sample_ts timestamp_ntz, server_id string, pid bigint, datname string, usename string, "
           "application_name string, state string, query_start timestamp_ntz, query string, "
           "wait_event_type string, wait_event string, blocking_pids array<bigint>, max_connections int")
    return spark.createDataFrame(rows, ddl), blocks


def _brute(blocks):
    present = set(blocks)
    edges = {p: sorted({b for b in bs if b in present}) for p, bs in blocks.items()}
    out = set()
    for s, nxt in edges.items():
        if not nxt:
            continue
        dist, q = {}, deque((n, 1) for n in nxt)
        while q:
            n, d = q.popleft()
            if n in dist:
                continue
            dist[n] = d
            q.extend((m, d + 1) for m in edges[n])
        roots = {(n, d) for n, d in dist.items() if not edges[n]}
        out |= {(s, n, d) for n, d in roots} if roots else {(s, None, None)}
    return out


def test_root_blockers_match_brute_force(spark):
    df, blocks = _sessions(spark)
    got = {(r["blocked_pid"], r["root_pid"], r["depth"]) for r in root_blockers(blocking_edges(df)).collect()}
    assert got == _brute(blocks)


def test_depth_one_rows_are_pairs_with_unblocked_blocker(spark):
    df, blocks = _sessions(spark)
    roots = {(r["blocked_pid"], r["root_pid"]) for r in root_blockers(blocking_edges(df)).collect() if r["depth"] == 1}
    pairs = {(r["blocked_pid"], r["blocking_pid"]) for r in blocking_pairs(df).collect()}
    blocked = {p for p, _ in pairs}
    assert roots == {(a, b) for a, b in pairs if b not in blocked}
