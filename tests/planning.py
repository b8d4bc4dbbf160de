"""The physical plan of a DataFrame as text, for tests of plan properties."""

from __future__ import annotations

import contextlib
import io


def plan_text(df) -> str:
    """The physical plan exactly as ``df.explain()`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()
