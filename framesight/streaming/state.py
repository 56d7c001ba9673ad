"""Per-camera state kept across micro-batches with ``applyInPandasWithState``.

Both operators emit changes (rows to add or to delete, keyed by camera and a
start time) so that a late frame that reshapes earlier output can correct it.
State holds only timestamps and small summaries, never pixels.
"""

from __future__ import annotations

import json

import pandas as pd

US = 1_000_000
STATE_SCHEMA = "doc STRING"


def _load(state) -> dict | None:
    if state.exists:
        return json.loads(state.get[0])
    return None


def _ts_us(series) -> list[int]:
    return [int(pd.Timestamp(v).value // 1000) for v in series]


def gaps_update(key, pdfs, state, gap_seconds: float):
    """State: first and last frame time and the current gaps (start, end) in µs.

    A frame before the first or after the last may open a gap at the edge; a
    frame inside a recorded gap splits it.  Changes are emitted as rows with
    ``deleted`` true for gaps that no longer hold.
    """
    limit = int(gap_seconds * US)
    s = _load(state) or {"first": None, "last": None, "gaps": []}
    before = {tuple(g) for g in s["gaps"]}
    times = sorted(t for pdf in pdfs for t in _ts_us(pdf["frame_ts"]))
    gaps = [tuple(g) for g in s["gaps"]]
    first, last = s["first"], s["last"]
    for t in times:
        if first is None:
            first = last = t
            continue
        if t < first:
            if first - t > limit:
                gaps.append((t, first))
            first = t
        elif t > last:
            if t - last > limit:
                gaps.append((last, t))
            last = t
        else:
            for i, (a, b) in enumerate(gaps):
                if a < t < b:
                    gaps.pop(i)
                    if t - a > limit:
                        gaps.append((a, t))
                    if b - t > limit:
                        gaps.append((t, b))
                    break
    after = set(gaps)
    state.update((json.dumps({"first": first, "last": last, "gaps": sorted(after)}),))
    added = sorted(after - before)
    added_starts = {a for a, _ in added}
    rows = [(a, b, False) for a, b in added]
    rows += [(a, b, True) for a, b in sorted(before - after) if a not in added_starts]
    if not rows:
        return
    yield pd.DataFrame({
        "camera_id": key[0],
        "gap_start": pd.to_datetime([a * 1000 for a, _, _ in rows], utc=True),
        "gap_end": pd.to_datetime([b * 1000 for _, b, _ in rows], utc=True),
        "gap_seconds": [(b - a) / US for a, b, _ in rows],
        "deleted": [d for _, _, d in rows],
    })


def sessions_update(key, pdfs, state, gap_seconds: float):
    """State: the camera's presence sessions (start, last, frames, max faces) in µs.

    A frame less than ``gap_seconds`` from a session's span joins it, and a frame
    that bridges two sessions merges them.  Changes are emitted keyed by
    session start, with ``deleted`` for sessions that were merged away.
    """
    limit = int(gap_seconds * US)
    s = _load(state) or {"sessions": []}
    sessions = [tuple(x) for x in s["sessions"]]
    before = set(sessions)
    frames = sorted((t, int(c)) for pdf in pdfs
                    for t, c in zip(_ts_us(pdf["frame_ts"]), pdf["face_count"]))
    for t, c in frames:
        touching = [x for x in sessions if x[0] - limit < t < x[1] + limit]
        rest = [x for x in sessions if x not in touching]
        start = min([t] + [x[0] for x in touching])
        end = max([t] + [x[1] for x in touching])
        n = 1 + sum(x[2] for x in touching)
        m = max([c] + [x[3] for x in touching])
        sessions = rest + [(start, end, n, m)]
    after = set(sessions)
    state.update((json.dumps({"sessions": sorted(after)}),))
    added = sorted(after - before)
    added_starts = {x[0] for x in added}
    removed = sorted(x for x in before - after if x[0] not in added_starts)
    rows = [(x, False) for x in added] + [(x, True) for x in removed]
    if not rows:
        return
    yield pd.DataFrame({
        "camera_id": key[0],
        "session_start": pd.to_datetime([x[0] * 1000 for x, _ in rows], utc=True),
        "session_end": pd.to_datetime([(x[1] + limit) * 1000 for x, _ in rows], utc=True),
        "n_frames": [x[2] for x, _ in rows],
        "max_faces": [x[3] for x, _ in rows],
        "deleted": [d for _, d in rows],
    })


def resent_update(key, pdfs, state, horizon_seconds: float):
    """State: every record (record time, partition, offset) with this exact key
    and value.  A record is dropped when another one with an earlier (time,
    partition, offset) lies at most ``horizon_seconds`` before it.  Emits each
    record whose kept/dropped status is new or changed.
    """
    limit = int(horizon_seconds * US)
    s = _load(state) or {"records": [], "kept": {}}
    recs = {tuple(r[:3]): r[3] for r in s["records"]}
    for pdf in pdfs:
        for t, p, o, cam in zip(_ts_us(pdf["record_ts"]), pdf["partition"], pdf["offset"],
                                pdf["camera_id"]):
            recs[(t, int(p), int(o))] = None if cam is None or cam != cam else cam
    ordered = sorted(recs)
    old = s["kept"]
    out = []
    prev_t = None
    new_kept = {}
    for r in ordered:
        kept = not (prev_t is not None and r[0] - prev_t <= limit)
        prev_t = r[0]
        k = f"{r[1]}/{r[2]}"
        new_kept[k] = kept
        if old.get(k) is None or old[k] != kept:
            out.append((r, recs[r], kept))
    state.update((json.dumps({"records": [[*r, recs[r]] for r in ordered], "kept": new_kept}),))
    if not out:
        return
    yield pd.DataFrame({
        "partition": [r[1] for r, _, _ in out], "offset": [r[2] for r, _, _ in out],
        "camera_id": [c for _, c, _ in out],
        "record_ts": pd.to_datetime([r[0] * 1000 for r, _, _ in out], utc=True),
        "deleted": [not k for _, _, k in out],
    })
