import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Makes texts of invented words, the same for the same seed."""
    def make(seed, words=60, stems="lorantivesumekodipa"):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(stems, k=rng.randint(3, 8))) for _ in range(words))
    return make
