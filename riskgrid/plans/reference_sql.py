"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file in this folder states in plain SQL what the job of
the same name returns, over tables named like the raw inputs. A file may start
with ``-- uses: a, b`` lines; those files are then prepended as common table
expressions under their own names, so shared steps such as clean orders or
the enriched fact are written once.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _load(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses.extend(x.strip() for x in line[len("-- uses:"):].split(",") if x.strip())
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: dict[str, str], stack: tuple[str, ...] = ()) -> None:
    if name in seen:
        return
    if name in stack:
        raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (name,))}")
    uses, body = _load(name)
    for dep in uses:
        _order(dep, seen, stack + (name,))
    seen[name] = body


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its dependencies inlined as CTEs."""
    parts: dict[str, str] = {}
    _order(name, parts)
    body = parts.pop(name)
    if not parts:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{sql}\n)" for dep, sql in parts.items())
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
