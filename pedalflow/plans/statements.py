"""The jobs stated in plain SQL over the survey tables, kept beside the Spark code as
its executable specification; the tests run them in DuckDB and compare results.

Each `sql/<job>.sql` file is one SELECT. Shared steps live in `sql/_<step>.sql`
as common table expressions; a first line `-- needs: _a, _b` names the steps a
file builds on, and `statement()` puts them in front, dependencies first.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    needs: list[str] = []
    lines = text.splitlines()
    if lines and lines[0].startswith("-- needs:"):
        needs = [n.strip() for n in lines[0][len("-- needs:"):].split(",") if n.strip()]
        text = "\n".join(lines[1:])
    return needs, text.strip().rstrip(";")


def _steps(names: list[str], seen: list[str]) -> list[str]:
    for name in names:
        if name in seen:
            continue
        needs, _ = _read(name)
        _steps(needs, seen)
        if name not in seen:
            seen.append(name)
    return seen


def statement(name: str) -> str:
    """Complete SQL text of one job."""
    needs, body = _read(name)
    steps = _steps(needs, [])
    if not steps:
        return body
    ctes = ",\n".join(_read(s)[1] for s in steps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def statement_names() -> list[str]:
    """Names of all jobs that have an SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
