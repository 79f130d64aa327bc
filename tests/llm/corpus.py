"""Made-up texts for the tests."""

import random

ALPHABET = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi", "be", "du"]


def word(r: random.Random) -> str:
    return "".join(r.choice(ALPHABET) for _ in range(r.randint(1, 4)))


def prose(r: random.Random, n: int) -> str:
    return " ".join(word(r) for _ in range(n))


def edited(r: random.Random, text: str, changes: int) -> str:
    """The text with some words replaced."""
    words = text.split()
    for at in r.sample(range(len(words)), min(changes, len(words))):
        words[at] = word(r)
    return " ".join(words)
