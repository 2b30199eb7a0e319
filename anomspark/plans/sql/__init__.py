"""DuckDB SQL that states what each job returns, used to test the Spark jobs.

A file may contain ``-- @include NAME key=value ...`` lines; each is replaced by
the common table expressions of ``_NAME.sql`` (for example the log parsers),
with ``{key}`` placeholders filled in.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @include "):
            words = stripped.split()[2:]
            body = (_HERE / f"_{words[0]}.sql").read_text()
            for word in words[1:]:
                key, value = word.split("=", 1)
                body = body.replace("{" + key + "}", value)
            out.append(_expand(body).rstrip())
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def query_sql(name: str) -> str:
    """The complete SQL text for job ``name``."""
    return _expand((_HERE / f"{name}.sql").read_text())
