"""Recorded feed responses, served to the feed source in place of a network.

``<folder>/<resource>.jsonl`` holds the records of a resource in feed order, and
``<folder>/<resource>-<offset>.status`` may hold the statuses of successive
attempts of one request, for example ``429 200``.
"""

import json
import os


def fetch(folder, resource, offset, limit, attempt, with_count=True):
    status_file = os.path.join(folder, f"{resource}-{offset}.status")
    if os.path.exists(status_file):
        with open(status_file, encoding="utf-8") as fh:
            codes = [int(code) for code in fh.read().split()]
        if (status := codes[min(attempt, len(codes) - 1)]) != 200:
            return status, json.dumps({"detail": "error"})
    with open(os.path.join(folder, f"{resource}.jsonl"), encoding="utf-8") as fh:
        records = [json.loads(line) for line in fh]
    count = {"count": len(records)} if with_count else {}
    return 200, json.dumps({**count, "next": None, "previous": None, "results": records[offset : offset + limit]})


def fetch_without_count(folder, resource, offset, limit, attempt):
    return fetch(folder, resource, offset, limit, attempt, with_count=False)
