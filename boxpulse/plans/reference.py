"""Reference SQL: DuckDB-dialect statements, one `<query>.sql` file beside the
query functions in this folder, that state exactly what a query returns.

They read the stored tables by name and serve as an independent statement
of the result in the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every `.sql` file in this package."""
    out = {}
    for entry in resources.files("boxpulse.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
