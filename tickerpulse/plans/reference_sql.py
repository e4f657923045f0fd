"""Reference SQL for the named queries, as plain DuckDB-compatible SQL.

Each query's statement lives in ``sql/<name>.sql`` and states the query's
result over the raw tables directly, sharing no code with the Spark
operators; tests run both and compare.  A file may start with
``-- uses: a, b`` to build on other statements, which are inlined as
common table expressions, so every resolved statement reads only the raw
tables.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- uses:"


def _text(name: str) -> str:
    return resources.files("tickerpulse.plans").joinpath("sql", f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(_USES):
            return [u.strip() for u in line[len(_USES):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def available() -> list[str]:
    """Names of all statements shipped with the package."""
    folder = resources.files("tickerpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The standalone statement for ``name`` with its dependencies inlined."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes},\n_result AS (\n{body}\n)\nSELECT * FROM _result"
