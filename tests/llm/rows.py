"""Small document tables for the corpus tests.  All texts are made up here."""

from __future__ import annotations

import random

WORDS = "the of and to in that house river stone green walk under light paper seven cloud ask north window table".split()


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice((" ", " ", " ", ". ", "\n")) for _ in range(n))


def odd_documents(seed: int = 1) -> list[tuple]:
    """``(doc_id, text, lang, source, n_chars)`` with copies, shared passages, nulls, blanks and one long text."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [texts[0], texts[1], texts[2] + " end", texts[3].upper()]
    texts += [prose(rng, 20) + passage + prose(rng, 20) for _ in range(12)]
    texts += [None, "", " \n\t\n ", "é" * 50, "word", "ab " * 400, prose(rng, 5000), "a\x0bb\r\nc d", "### $$$ %%% " * 30]
    return [(k, t, "en", rng.choice(("a", "b", "b", "b", None)), len(t or "")) for k, t in enumerate(texts)]


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
