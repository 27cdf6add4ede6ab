"""Reference SQL queries that define the expected job outputs, in DuckDB's dialect.

Each job with an exact result has a `<job>.sql` next to it, written for clarity rather than speed.
The tests compare the job against it. A `-- uses: a, b=c` directive lists the other files to include
as CTEs; `b=c` includes file c under the alias b, overriding file b.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def prepend_dependencies(statement: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    files, ctes = find_definition_files(), {}

    def collect_dependencies(sql: str) -> None:
        for dependency in (
            ",".join(_USES_DIRECTIVE.findall(sql)).replace(",", " ").split()
        ):
            name, _, source = dependency.partition("=")
            if name not in ctes:
                body = files[source or name].read_text()
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    clauses = [
        f"{name} AS (\n{body})" for name, body in {**ctes, "answer": statement}.items()
    ]
    return "WITH " + ",\n".join(clauses) + "\nSELECT * FROM answer"


def definition(job_name: str) -> str:
    """Return the job's reference query as a single SQL statement over the input tables."""
    return prepend_dependencies(find_definition_files()[job_name].read_text())
