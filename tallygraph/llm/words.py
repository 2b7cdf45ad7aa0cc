"""Words as runs of ASCII letters, digits and non-ASCII characters, lower-cased in A-Z only."""

from __future__ import annotations

# byte table: A-Z become a-z, every other ASCII byte outside a-z and 0-9 becomes a space
_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text; null has none."""
    return (text or "").encode("utf-8", "replace").translate(_TABLE).split()
