"""Reference SQL for some jobs, written for DuckDB over the input tables.

Each file states, independently of the Spark plan, what one job returns;
the tests run both and compare.  Tables are referenced by their names
(``ecg_lines``, ``abp_lines``, ``vital_messages``, ``subjects``,
``frame_labels``).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
