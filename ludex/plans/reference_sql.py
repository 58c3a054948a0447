"""DuckDB statements that state what the exact jobs return.

Each ``sql/<name>.sql`` file holds a final SELECT; its first line lists the
shared fragments (common table expressions) it needs.  ``statement(name)``
assembles the runnable text.  They serve as independent checks of the Spark
jobs over the same raw tables, registered as views under their table names.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")
FRAGMENTS = ("catalog_base", "launch_base", "history_base", "video_base", "labels_base", "text_base")


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and f[:-4] not in FRAGMENTS)


def statement(name: str) -> str:
    body = _read(name)
    first, _, rest = body.partition("\n")
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    else:
        rest = body
    if not uses:
        return rest
    ctes = ",\n".join(_strip_comment(_read(u)) for u in uses)
    rest = rest.lstrip()
    if rest.startswith(","):
        return f"WITH {ctes}\n{rest}"
    return f"WITH {ctes}\n{rest}"


def _strip_comment(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.startswith("--")).strip()
