"""Made-up credentials and harmless runs that resemble them, set into real surroundings to train a network on.

All values are drawn at random; only prefixes, alphabets and lengths are those of the public formats.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

LETTERS, DIGITS = string.ascii_letters, string.digits
PLAIN, URL_SAFE, BASE_64 = LETTERS + DIGITS, LETTERS + DIGITS + "-_", LETTERS + DIGITS + "+/"
BASE_32 = string.ascii_uppercase + "234567"

# The parts of each kind of credential: fixed texts, and alphabets with the number of characters drawn from them.
CREDENTIALS = {
    "source host token": ["ghp_", (PLAIN, 36)],
    "source host access token": ["glpat-", (URL_SAFE, 20)],
    "chat bot token": ["xoxb-", (DIGITS, 12), "-", (DIGITS, 12), "-", (PLAIN, 24)],
    "payment key": ["sk_live_", (PLAIN, 24)],
    "maps key": ["AIza", (URL_SAFE, 35)],
    "mail key": ["SG.", (URL_SAFE, 22), ".", (URL_SAFE, 43)],
    "package registry token": ["npm_", (PLAIN, 36)],
    "model service key": ["sk-", (PLAIN, 48)],
    "signed web token": ["eyJ", (URL_SAFE, 33), ".eyJ", (URL_SAFE, 61), ".", (URL_SAFE, 43)],
    "cloud secret key": [(BASE_64, 40)],
    "storage account key": [(BASE_64, 86), "=="],
    "one-time password seed": [(BASE_32, 32)],
    "generated password": [(PLAIN, 16)],
    "session id": [(PLAIN, 26)],
}

# Harmless runs: W stands for a word, C for a capitalised one, A for a capital letter and 0 for a digit.
HARMLESS = [
    "W0.W.com", "W.W00.org", "www.W.com/W/W-00.html", "W/W/W/W_00.txt", "W_W_00000000.pdf", "W-W-0000-00-00.csv", "W.00", "W.0000", "W-0.00.0-beta",
    "CCC0", "WCC00", "W_W_W_0", "W-W-W-W-00", "0000-00-00T00.00.00Z", "AAA-0000-000000", "AA-0000000000", "A000000000000", "00000000AAA",
    "IMG_00000000_000000.jpg", "W00/W00/W00/W00", "00.000.000W", "W0W.W@W.com", "C.C.C.0000", "W=0000/W=00/W-00000.parquet", "W.W.W.0.0",
]


def _credential(draw: random.Random, parts: Iterable) -> str:
    return "".join(p if isinstance(p, str) else "".join(draw.choices(p[0], k=p[1])) for p in parts)


def _harmless(draw: random.Random, words: list[str], form: str) -> str:
    fill = {
        "W": lambda: draw.choice(words), "C": lambda: draw.choice(words).capitalize(), "A": lambda: draw.choice(string.ascii_uppercase), "0": lambda: draw.choice(DIGITS)}
    return re.sub(r"(?<![A-Za-z])[WCA]+(?![a-z])|[WC](?=[A-Z])|0", lambda m: "".join(fill[c]() for c in m[0]), form)


def examples(contexts: list[str], count: int, kinds: Iterable[str] = tuple(CREDENTIALS), seed: int = 3) -> list[tuple[str, str, str, bool]]:
    """``count`` findings, every other one a credential: the text before it, itself, the text after it and whether it is one.

    Surroundings, and half of the words in harmless runs, come from ``contexts``.
    """
    draw = random.Random(seed)
    made = ["".join(draw.choice("bcdfghklmnprstvw") + draw.choice("aeiou") for _ in range(draw.randrange(1, 5))) + draw.choice(["", "n", "s", "r"]) for _ in range(500)]
    real = [w for c in contexts for w in re.findall(r"(?<!\w)[a-z]{2,}(?!\w)", c)]
    kinds, found = list(kinds), []
    for n in range(count):
        secret, words = n % 2 == 1, real if real and n % 4 < 2 else made
        run = _credential(draw, CREDENTIALS[draw.choice(kinds)]) if secret else _harmless(draw, words, draw.choice(HARMLESS))
        context = draw.choice(contexts) if contexts else ""
        half = len(context) // 2
        before, after = draw.choice([(" ", " "), (" ", ". "), (": ", "\n"), (' "', '" '), ("\n", "\n"), (" (", ") ")])
        found.append((context[:half] + before, run, after + context[half:], secret))
    return found
