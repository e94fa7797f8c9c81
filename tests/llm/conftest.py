"""Helpers shared by the text operator tests."""

from __future__ import annotations

import re

import pytest


@pytest.fixture(scope="session")
def plain_words():
    """Words of a text, one regular expression at a time."""
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper))
