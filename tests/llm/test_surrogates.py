"""Keys in capitals and repeated names; all of them are made up for the tests."""

import pytest

from reelrank.llm import surrogates

KEY = b"test"


def test_keys_in_capitals_are_replaced():
    secret = "9233A8EC" * 4
    text, n = surrogates.replace(f'TOKEN = "{secret}" and {secret.lower()}', KEY)
    new = text.split('"')[1]
    assert n == 2 and new != secret and new == new.upper() and len(new) == 32
    assert text == f'TOKEN = "{new}" and {new.lower()}'


def test_later_mentions_of_a_name_get_its_surrogate():
    text, n = surrogates.replace("Keller? Frau Anna Keller kam. Dann ging Keller, KELLER, Kellers Hund und Anna in den Kellerraum.", KEY)
    first, last = text.split("Frau ")[1].split(" kam")[0].split(" ")
    assert n == 6 and {first, last}.isdisjoint({"Anna", "Keller"})
    assert text == f"{last}? Frau {first} {last} kam. Dann ging {last}, {last.upper()}, {last}s Hund und {first} in den Kellerraum."


@pytest.mark.parametrize("before, entity, after", [
    ("Dr ", "李明", ""), ("", "王@example.com", "."), ("", "_.@example.com", ""), ("call ", "212-555-0199", " now"), ("Tel. ", "030 1234567", ""),
    ("to ", "DE89 3704 0044 0532 0130 00", "."), ("at ", "2001:db8::ff00:42:8329", ""), ("", "2001:0db8:0000:0000:0000:ff00:0042:8329", " ok")])
def test_every_detected_entity_changes(before, entity, after):
    text, n = surrogates.replace(before + entity + after, KEY)
    new = text[len(before):len(text) - len(after)]
    assert n == 1 and text.startswith(before) and text.endswith(after) and new != entity and len(new) == len(entity)
    assert [c.isalnum() for c in new] == [c.isalnum() for c in entity]


def test_account_numbers_stay_valid_and_distinct():
    def valid(iban):
        plain = iban.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1

    numbers = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", *(f"DE00{n:018}" for n in range(300))]
    new = [surrogates.surrogate(KEY, "iban", n) for n in numbers]
    assert [valid(n) for n in new[:2]] == [True, True] and len(set(new)) == len(numbers)


def test_ordinary_numbers_stay():
    text = "In 2024, 1,000 of 03-12 rooms at 10:30:15, version 1.2.3-4, ratio 3:4, ISBN 978 and B::A stay."
    assert surrogates.replace(text, KEY) == (text, 0)
