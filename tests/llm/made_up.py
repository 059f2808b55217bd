"""Texts that are made up for the tests."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"


def make_words(seed: int, n_words: int) -> list[str]:
    """Generate random nonsense words; different seeds produce no shared phrases."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo é ü".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int = 60) -> str:
    return " ".join(make_words(seed, n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
