"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is the expected result of one query, written over
the raw tables registered as views under their own names (``card_txns``,
``card_holders``, ``bank_branches``, ``loan_apps``, ``holder_edits``).  A
first line ``-- uses: ct, ch`` names the shared definitions of the typed
tables (``_ct.sql`` and so on) that :func:`reference_sql` puts in front.
The test suite runs these in DuckDB and compares them with the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_ORDER = ["ct", "ch", "br", "la", "ed", "rd", "hh"]


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The full DuckDB SQL for query ``name``, shared table definitions included."""
    body = (_HERE / f"{name}.sql").read_text()
    m = re.match(r"--\s*uses:\s*([a-z, ]+)\n", body)
    uses = [u.strip() for u in m.group(1).split(",")] if m else []
    if m:
        body = body[m.end():]
    if not uses:
        return body
    ctes = ",\n".join(f"{u} AS (\n{(_HERE / f'_{u}.sql').read_text().strip()}\n)"
                      for u in _ORDER if u in uses)
    body = body.strip()
    m = re.match(r"WITH(\s+RECURSIVE)?\s", body, re.IGNORECASE)
    if m:
        return f"WITH{m.group(1) or ''} {ctes},\n{body[m.end():]}"
    return f"WITH {ctes}\n{body}"
