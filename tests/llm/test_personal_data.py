"""Personal data in made-up texts, against a plain search for each pattern."""

import random
import re

from pyspark.sql import functions as F

from collospark.llm.personal_data import find_spans, luhn, personal_data
from tests.llm.texts import ODD, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind: str, found: str) -> bool:
    digits = len(re.findall("[0-9]", found))
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True,
            "card": 12 <= digits <= 19 and luhn(found), "phone": 9 <= digits <= 15}[kind]


def test_base_kinds_equal_a_plain_search():
    pick = random.Random(4)
    parts = ["a@b.c", "@", ".", "x.y-z@mail.org", "+1 (201) 555-0100", "+", "4111 1111 1111 1111", "10.0.0.1",
             "300.1.1.1", "1.2.3", " ", "-", "7", "00", "word", "é", "_"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 9)))
        plain = {(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
                 if accepted(kind, m[0])}
        assert {s[:3] for s in find_spans(text) if s[0] in PLAIN} == plain, text


def test_check_digits_and_context_decide():
    # Published example numbers, not real accounts.
    assert [s[0] for s in find_spans("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert find_spans("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert [s[0] for s in find_spans("phone: 555-010-9999")] == ["local"]
    assert find_spans("sizes 555-010-9999") == []


def test_account_numbers_end_where_their_country_says():
    # Published example numbers, not real accounts.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947",
               "FR14 2004 1010 0505 0001 3M02 606", "MT84MALT011000012345MTLCAST001S"]
    for number in numbers:
        for after in ("", " BIC", " 500 EUR", " BIC DEUTDEFF 20 EUR", " now", ", 7", f" {numbers[1]}"):
            found = [number, numbers[1]] if numbers[1] in after else [number]
            text = f"REF AB12 {number}{after}"
            assert [text[s:e] for kind, s, e, _ in find_spans(text) if kind == "iban"] == found, text
    assert find_spans("GB82 WEST 1234 5698 7654 32BIC") == []


def test_local_numbers_may_have_long_groups():
    # Made-up numbers.
    for number in ("0171 1234567", "030 12345678", "(030) 12345678", "1234567-89", "033205/123456", "0171 12345"):
        for after in ("", ".", " or write", " 202401 EUR", " 0172 7654321"):
            text = f"Telefon {number}{after}"
            found = [text[s:e] for kind, s, e, _ in find_spans(text) if kind == "local"]
            assert found == [number, after.strip()] if "765" in after else [number], text
    assert find_spans("sizes 0171 1234567") == find_spans("Telefon 12345678901 12") == []


def test_secrets_need_randomness_and_context():
    # Made-up keys.
    key, mixed = "9f3c1a7be02d4856c1d09ae37b5f2468ad10c9e7", "Zk3vQ9_tW1x-B7nR5mLp2sYd"
    for text in (f'so token = "{key}" and', f'TOKEN: {key.upper()}!', f"api_key={mixed}", f"my_access_token {mixed}."):
        assert [text[s:e].strip("=") for kind, s, e, _ in find_spans(text) if kind == "secret"] in ([key], [key.upper()], [mixed])
    for text in (f"commit {key}", "token = this-is-a-long-title-of-words", "token 2024-01-01-2024-01-02-2024",
                 "token " + "ab" * 20, f"token {key * 6}"):
        assert [s for s in find_spans(text) if s[0] == "secret"] == [], text


def test_secrets_may_hold_a_card_number():
    # A published test number inside a made-up key.
    text = 'token = "a4b9c4111111111111111d7e2f0"'
    assert [(kind, text[s:e]) for kind, s, e, _ in find_spans(text)] == [
        ("secret", "a4b9c4111111111111111d7e2f0"), ("card", "4111111111111111")]


def test_long_runs_take_linear_time():
    for run in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 500_000, "1.1.1." * 300_000, "+1-" * 500_000,
                "GB82 " * 400_000, "12 " * 600_000, "a1" * 1_000_000, "token a1b2 " * 200_000, "1234567 " * 250_000):
        find_spans(run)


def test_column_gives_one_array_per_row(spark):
    docs = documents(spark, [*ODD, "mail me@here.org"])
    rows = docs.select("doc_id", personal_data(F.col("text")).alias("found")).collect()
    assert [(r.doc_id, [tuple(s)[:3] for s in r.found]) for r in rows if r.found] == [(len(ODD), [("email", 5, 16)])]
    assert len(rows) == len(ODD) + 1
