"""Reference SQL for the queries, in DuckDB's dialect, as an independent statement of results.

Each query's SQL lives in ``<query>.sql`` beside this module. A line
``-- needs: <prelude>, ...`` names shared preludes (``batch_labelled.sql`` and so on), which
are prepended as common table expressions together with the preludes they build on. The SQL
reads the input tables as views named after them (``rfm_snapshot``, ``order_lines``, ...).
"""

from importlib import resources

# Each prelude and the preludes it reads, in dependency order.
PRELUDES = {
    "snapshot_parsed": (),
    "cast_rows": ("snapshot_parsed",),
    "batch_rows": ("cast_rows",),
    "batch_labelled": ("batch_rows",),
    "dashboard_rows": ("snapshot_parsed",),
    "dashboard_labelled": ("dashboard_rows",),
    "ledger_customers": (),
    "ledger_scores": ("ledger_customers",),
    "segments_by_quarter": (),
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _closure(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in PRELUDES[n]:
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    return order


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    raw = _text(name)
    needs = [
        item.strip()
        for line in raw.splitlines()
        if line.startswith("-- needs:")
        for item in line.split(":", 1)[1].split(",")
    ]
    body = _strip_comments(raw)
    if not needs:
        return body
    order: list[str] = []
    for prelude in needs:
        order += [p for p in _closure(prelude) if p not in order]
    ctes = ",\n".join(_strip_comments(_text(p)) for p in order)
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {ctes}{joiner}{body}"


def query_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        stem = entry.name.removesuffix(".sql")
        if entry.name.endswith(".sql") and stem not in PRELUDES:
            names.append(stem)
    return sorted(names)


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    return {name: reference_sql(name) for name in query_names()}
