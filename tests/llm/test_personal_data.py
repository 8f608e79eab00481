"""What the candidate model finds in plain sentences, without any word that hints at it. All data are made up."""

from __future__ import annotations

import random
import string
import time

import pytest

from quarry.llm import personal_data as P


def drawn(rng: random.Random, pool: str, n: int) -> str:
    return "".join(rng.choice(pool) for _ in range(n))


KEYS, HEX = string.ascii_letters + string.digits, "0123456789abcdef"
PERSONAL = {
    "phone": lambda r: f"({drawn(r, string.digits, 3)}) {drawn(r, string.digits, 3)}-{drawn(r, string.digits, 4)}",
    "insurance": lambda r: f"{drawn(r, string.digits, 3)}-{drawn(r, string.digits, 2)}-{drawn(r, string.digits, 4)}",
    "bank account": lambda r: P.compose("GB% !!!! #### #### #### ##", r),
    "key with slashes": lambda r: drawn(r, KEYS + "/+", 40),
    "long token": lambda r: drawn(r, KEYS, 350),
}
HARMLESS = {
    "commit": lambda r: "commit " + drawn(r, HEX, 40),
    "date": lambda r: f"20{drawn(r, string.digits, 2)}-0{r.randint(1, 9)}-1{r.randint(0, 9)}",
    "book number": lambda r: f"978-3-{drawn(r, string.digits, 4)}-{drawn(r, string.digits, 4)}-1",
    "path": lambda r: "/usr/share/doc/python3/" + drawn(r, string.ascii_lowercase, 8),
    "count": lambda r: drawn(r, "123456789", 8),
}


def whole_and_any(make, n: int = 100) -> tuple[float, float]:
    """Shares of sentences in which all of the planted text, or any text, is found."""
    rng, model, whole, some = random.Random(7), P.trained_model(), 0, 0
    for _ in range(n):
        own = make(rng)
        text = f"We walked home and then saw {own} near the old bridge."
        strict = P.strict_spans(text)
        found = strict + model.select([text], [strict])[0]
        whole += any(text[a:b] == own for _, a, b in found)
        some += bool(found)
    return whole / n, some / n


@pytest.mark.parametrize("name", PERSONAL)
def test_personal_data_without_hints_is_found_whole(name):
    assert whole_and_any(PERSONAL[name])[0] >= 0.95


@pytest.mark.parametrize("name", HARMLESS)
def test_harmless_numbers_and_tokens_stay(name):
    assert whole_and_any(HARMLESS[name])[1] <= 0.02


def test_account_check_digits():
    assert P.passes_iban("GB82 WEST 1234 5698 7654 32") and not P.passes_iban("GB83 WEST 1234 5698 7654 32")


@pytest.mark.parametrize("piece", ["7", "7 ", "a", "a-", "a/7", "AB12 ", "(7", "7-", "a@"])
def test_long_runs_take_linear_time(piece):
    text, start = piece * 200_000, time.perf_counter()
    P.trained_model().select([text], [P.strict_spans(text)])
    assert time.perf_counter() - start < 40
