"""Made-up prose in two languages."""

from __future__ import annotations

import random

WORDS = {
    "en": "the and that with from which their there would about other these people could time only first water long after".split(),
    "de": "der die und das nicht auch eine sich werden einen über können wurde durch zwischen straße schule wenn immer größe".split(),
}


def prose(seed: int, size: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "ly", "en"]) for _ in range(size))
