"""What the queries return, stated as plain DuckDB SQL with no regard for scale. Tests compare the two.

A definition is a file in the `sql` folder beside the code. It may select from the input tables and from
the definitions that it lists in a `-- Uses:` line.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def load_definition(name: str, *more_packages: Path) -> str:
    """The definition `name` as one statement that needs nothing but the input tables."""
    paths = {
        path.stem: path
        for root in (_PACKAGE, *more_packages)
        for path in root.glob("*/sql/*.sql")
    }
    texts: dict[str, str] = {}

    def include(part: str) -> None:
        text = paths[part].read_text(encoding="utf-8")
        for listed in _USES_PATTERN.findall(text):
            for used in listed.split(", "):
                include(used)
        texts.setdefault(part, text)

    include(name)
    clauses = ",\n".join(f"{part} AS (\n{text})" for part, text in texts.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
