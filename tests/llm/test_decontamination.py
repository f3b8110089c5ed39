"""Benchmark items made up for the tests, in copies with many edits."""

import random

from reelrank.llm import decontamination


def test_copies_edited_nearly_up_to_the_limit_are_found():
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    items = [text(28) for _ in range(150)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(int(0.17 * len(item))):
            copy[rng.randrange(len(copy))] = rng.choice("abcdefghijklmnopqrstuvwxyz")
        texts.append(f"{text(rng.randint(5, 60))} {''.join(copy)} {text(30)}".encode())
    found = decontamination.Finder([(i, t.encode()) for i, t in enumerate(items)]).find(texts)
    assert sum(doc == item for doc, item, *_ in found) >= 0.9 * len(items)


def test_exact_copies_of_short_items_are_found():
    items = [b"ab", b"What is the capital?", b"what IS\tthe capital?", b"x" * 63, "где é?".encode()]
    texts = [b"", b"So: what is  the capital? What is the Capital? " + b"x" * 70, "Ab. Где é? где é?".encode(), b"a", b"b"]
    found = decontamination.Finder(list(enumerate(items))).find(texts)
    exact = {(doc, item, start, length) for doc, item, start, length, distance in found if distance == 0}
    assert exact == {(1, 1, 26, 20), (1, 2, 26, 20), (1, 3, 47, 63), (2, 0, 0, 2), (2, 4, 15, 10)}


def test_only_texts_that_cannot_hold_an_item_are_ruled_out_early():
    rng = random.Random(3)
    near = 0
    for _ in range(300):
        item = bytes(rng.choices(b"abcdefgh ", k=rng.randint(1, 90)))
        copy = bytearray(item)
        for _ in range(rng.randint(0, len(item) // 4)):
            at = rng.randrange(len(copy) + 1)
            copy[at:at + rng.randint(0, 1)] = bytes(rng.choices(b"abcdefgh ", k=rng.randint(0, 1)))
        text = bytes(rng.choices(b"xyz", k=20)) + copy + bytes(rng.choices(b"xyz", k=20))
        edits = int(decontamination.MAX_EDITS * len(item))
        if decontamination.edit_distance(item, text)[0] <= edits:
            near += 1
            assert decontamination.may_be_near(item, text, edits)
    assert near > 100
    assert not decontamination.may_be_near(b"what is the capital of france", b"a text about something else altogether", 5)
