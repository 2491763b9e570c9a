"""Match file names against glob patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_GLOB_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": "\\%", "_": "\\_", "\\": "\\\\"}
)


def first_matching_label(name: str, labels: Mapping[str, str]) -> Column:
    """Return the label of the first matching glob (``*`` and ``?``), or null if none matches."""
    matches = (
        F.when(F.col(name).like(p.translate(_GLOB_TO_LIKE)), label)
        for p, label in labels.items()
    )
    return F.coalesce(*matches, F.lit(None).cast("string"))
