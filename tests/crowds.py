"""Synthetic companies skewed toward one chain name and one building, with many near matches."""

import random

_SYLLABLES = "ba ko ri mun del 𠀀 sto al".split()
_TRADES = ("Tools", "Foods", "Consulting")


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        num_deleted = rng.randrange(2)
        text = (
            text[:position]
            + rng.choice(["", "1", "K"])
            + text[position + num_deleted :]
        )
    return text


def company(index: int) -> dict:
    """Generate a company. One third share a chain name and another third share a building."""
    rng = random.Random(index)

    def generate_word(num_syllables: int) -> str:
        return "".join(rng.choices(_SYLLABLES, k=num_syllables))

    record = {
        "name": f"{generate_word(4)} {rng.choice(_TRADES)}",
        "streetaddress": f"{rng.randrange(2000)} {generate_word(3)} Road",
        "city": generate_word(2),
        "state": rng.choice(["North", "South", None]),
        "postal_code": f"{rng.randrange(10**5):05d}",
        "country": "GB",
    }
    shared_address = {
        "streetaddress": f"1 Spire Way {index}",
        "city": "Leeds",
        "postal_code": "LS1 1AA",
    }
    return record | [{}, {"name": "Acme Coffee"}, shared_address][index % 3]


def corrupt_company(original: dict, seed: object) -> dict:
    """Return a copy of the company with random typos and null fields to simulate user input."""
    rng = random.Random(str(seed))
    noisy_fields = {
        field: add_typos(value, rng.choice([0, 0, 0, 1, 2, 5]), rng)
        for field, value in original.items()
        if value and field != "country"
    }
    missing_fields = rng.sample(list(original), rng.choice([0, 0, 0, 1, 2]))
    return original | noisy_fields | dict.fromkeys(missing_fields)
