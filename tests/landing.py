"""Writes small delivery areas for lake and stream tests (contents made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pricelake.sources.tables import SURVEY_COLUMNS


def _field(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return str(v)


def write_file(path: str, rows: list[tuple], mtime: dt.datetime | None = None) -> None:
    """One delivered TSV file with a header row; NULL as an empty field."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\t".join(SURVEY_COLUMNS) + "\n")
        for r in rows:
            out.write("\t".join(_field(v) for v in r) + "\n")
    if mtime is not None:
        stamp = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
