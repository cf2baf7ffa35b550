"""Sequential reference for person change logs, used by the tests.

Applies each change in order, one document at a time, exactly as the change-log
rules read; the Spark job must give the same snapshot.
"""

from __future__ import annotations

import json


def apply_sequential(people: list[dict], changes: list[dict]) -> dict[str, dict]:
    docs = {}
    for p in people:
        docs[p["_id"]] = {"first_name": p.get("first_name"), "last_name": p.get("last_name"), "first": None,
                          "last": None, "age": p.get("age"), "new_field": p.get("new_field"), "nickname": None,
                          "addresses": None if p.get("addresses") is None else [dict(a) for a in p["addresses"]]}
    seen = set()
    unique = []
    for c in changes:
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        unique.append(c)
    unique.sort(key=lambda c: (c["changed_at"], c["change_id"]))
    deleted = set()
    for c in unique:
        pid = c["person_id"]
        if pid not in docs or pid in deleted:
            continue
        d = docs[pid]
        op, field = c["op"], c["field"]
        value = None if c["value"] is None else json.loads(c["value"])
        if op == "set":
            d[field] = value
        elif op == "inc" and isinstance(value, (int, float)):
            d[field] = (d.get(field) or 0) + value
        elif op == "rename":
            if d.get(field) is not None:
                d[value] = d[field]
                d[field] = None
        elif op == "unset":
            d[field] = None
        elif op == "replace":
            for k in list(d):
                d[k] = None
            for k in ("first_name", "last_name", "age"):
                d[k] = (value or {}).get(k)
        elif op == "delete":
            deleted.add(pid)
        elif op == "add_address":
            if d["addresses"] is None:
                d["addresses"] = []
            if value not in d["addresses"]:
                d["addresses"].append(value)
    return {k: v for k, v in docs.items() if k not in deleted}
