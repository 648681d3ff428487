"""A plain-Python replay of the change feed, change by change, used as a brute-force check."""

from __future__ import annotations

import json


def _record(body: str | None, unwrap: bool):
    if body is None:
        return None, False
    try:
        value = json.loads(body)
    except ValueError:
        return None, False
    if unwrap and isinstance(value, dict) and "_source" in value:
        value = value["_source"]
    return value, True


def replay(hits: list[dict], edits: list[dict], until=None) -> dict[str, tuple[int, object]]:
    """Final live films: hit_id -> (version, record); records are parsed JSON (None if invalid)."""
    state: dict[str, list] = {}
    newest: dict[str, dict] = {}
    for h in hits:
        cur = newest.get(h["hit_id"])
        if cur is None or h["version"] > cur["version"]:
            newest[h["hit_id"]] = h
    for hit_id, h in newest.items():
        rec, _ = _record(h["body"], unwrap=True)
        state[hit_id] = [True, h["version"], rec]
    seen = set()
    unique = []
    for e in edits:
        if e["change_id"] in seen:
            continue
        seen.add(e["change_id"])
        if until is not None and e["op_time"] > until:
            continue
        unique.append(e)
    unique.sort(key=lambda e: (e["hit_id"], e["version"], e["change_id"]))
    for e in unique:
        live, version, rec = state.get(e["hit_id"], [False, None, None])
        if version is not None and e["version"] <= version:
            continue
        if e["op"] == "index":
            body, _ = _record(e["body"], unwrap=False)
            state[e["hit_id"]] = [True, e["version"], body]
        elif e["op"] == "delete":
            state[e["hit_id"]] = [False, e["version"], None]
        else:
            body, _ = _record(e["body"], unwrap=False)
            if live and isinstance(rec, dict) and isinstance(body, dict):
                merged = dict(rec)
                merged.update(body)
                state[e["hit_id"]] = [True, e["version"], merged]
    return {k: (v[1], v[2]) for k, v in state.items() if v[0]}
