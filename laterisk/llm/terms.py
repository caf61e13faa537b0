"""Words as search and sampling count them: runs of ASCII letters and digits and of other characters."""

from __future__ import annotations

import re

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order. Only A to Z are lower-cased; a null text has none."""
    return _TERM.findall(text.lower()) if text else []
