"""DuckDB SQL stating what a query returns, one ``<query>.sql`` file per
query, over the project's tables registered as views under their names.
The tests compare each query with its SQL; the SQL is written independently
of the Spark plan (for example token joins instead of array folds)."""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load_all() -> dict[str, str]:
    return {f[:-4]: load(f[:-4]) for f in sorted(os.listdir(HERE)) if f.endswith(".sql")}
