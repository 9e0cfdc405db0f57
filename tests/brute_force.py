"""Brute-force reference implementation of the matching rules in pure Python."""

import re
import unicodedata
from collections import Counter
from functools import cache

LEGAL_FORMS = "LTD LIMITED INC LLC PLC BV GMBH CORP CO".split()


@cache
def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def words(text: str | None) -> list[str]:
    def is_alphanumeric(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "Nd"))

    return "".join(
        c if is_alphanumeric(c) else " " for c in (text or "").upper()
    ).split()


def standardized(company: dict) -> tuple:
    """Return the normalized name, street number, street name, city, state, postcode and country."""
    name = words(company["name"])
    street = words(company["streetaddress"])
    if len(name) > 1 and name[-1] in LEGAL_FORMS:
        name.pop()
    street_number = next(
        (token for token in street if re.fullmatch("[0-9]+", token)), ""
    )
    if street_number:
        street.remove(street_number)
    city, state, country = (
        " ".join(words(company[key])) for key in ("city", "state", "country")
    )
    postcode = "".join(words(company["postal_code"]))
    fields = (
        " ".join(name),
        street_number,
        " ".join(street),
        city,
        state,
        postcode,
        country,
    )
    return tuple(field or None for field in fields)


def get_blocking_keys(company: dict) -> set[tuple]:
    name, _, _, city, _, postcode, country = standardized(company)
    keys = [
        ("name", name),
        ("postcode", postcode),
        ("city_name", city, name and name[:4]),
    ]
    return {(*key, country) for key in keys if country and all(key)}


def scores(record: dict, entry: dict) -> tuple[str, float, int]:
    """Return the match grade, name score and confidence code for a record and a directory entry."""
    grades, similarities = "", []
    for a, b in zip(standardized(record)[:6], standardized(entry)):
        max_len = max(len(a), len(b)) if a and b else 0
        similarities.append(
            100 * (max_len - edit_distance(a, b)) // max_len if max_len else 0
        )
        grades += (
            "Z"
            if not max_len
            else "A" if a == b else "B" if similarities[-1] >= 70 else "F"
        )
    num_similar = sum(grade in "AB" for grade in grades[1:])
    confidence = {"A": 5 + num_similar, "B": 3 + num_similar}.get(
        grades[0], max(1, num_similar - 1)
    )
    return f"{grades[:5]}ZZ{grades[5]}ZZZ", float(similarities[0]), confidence


def score_pairs(
    records: list[dict], entries: list[dict], max_block: int
) -> list[tuple]:
    """Score every record and entry pair that shares a blocking key, skipping oversized blocks.

    Each result is (record_id, duns, by_name, by_postcode, by_city_name, grade, name score,
    confidence).
    """
    entry_keys = [get_blocking_keys(entry) for entry in entries]
    block_sizes = Counter(key for keys in entry_keys for key in keys)
    pairs = []
    for record in records:
        record_keys = {
            key for key in get_blocking_keys(record) if block_sizes[key] <= max_block
        }
        for entry, keys in zip(entries, entry_keys):
            if key_types := {key[0] for key in record_keys & keys}:
                flags = (
                    key_type in key_types
                    for key_type in ("name", "postcode", "city_name")
                )
                pairs.append(
                    (record["record_id"], entry["duns"], *flags, *scores(record, entry))
                )
    return pairs


def select_top_k_pairs(
    pairs: list[tuple], k: int, minimum_confidence: int = 1
) -> list[tuple]:
    """Select each record's top ``k`` pairs from ``score_pairs`` that meet the minimum confidence.

    Each result is (record_id, candidate_no, duns, confidence, name score).
    """
    ranks, top_pairs = Counter(), []
    for record_id, duns, *_, score, confidence in sorted(pairs, key=_pair_sort_key):
        ranks[record_id] += 1
        if ranks[record_id] <= k and confidence >= minimum_confidence:
            top_pairs.append((record_id, ranks[record_id], duns, confidence, score))
    return top_pairs


def greedy_links(pairs: list[tuple]) -> list[tuple]:
    """Greedily select one-to-one (left, right, confidence, name score) links from scored pairs."""
    links = []
    for left, right, *_, score, confidence in sorted(pairs, key=_pair_sort_key):
        if all(left != link[0] and right != link[1] for link in links):
            links.append((left, right, confidence, score))
    return links


def _pair_sort_key(pair: tuple) -> tuple:
    return -pair[-1], -pair[-2], *pair[:2]
