"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, each led by as many underscores as it takes to differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    depth = 0
    while any("_" * depth + name.lower() in taken for name in names):
        depth += 1
    return ["_" * depth + name for name in names]
