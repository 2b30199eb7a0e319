"""Plain search terms of texts."""

from __future__ import annotations

# Terms are runs of ASCII letters, digits and all non-ASCII characters; only A-Z are lower-cased.
_LOWERED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order, repeats included, as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_LOWERED).split()
