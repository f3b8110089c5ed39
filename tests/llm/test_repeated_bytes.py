"""Texts made up for the tests."""

import random
import tracemalloc

from reelrank.llm import repeated_bytes


def test_a_batch_takes_memory_in_proportion_to_its_texts():
    rng = random.Random(5)
    texts = [rng.randbytes(2000) for _ in range(1000)]
    texts += texts[:200]
    tracemalloc.start()
    try:
        ask, sure = repeated_bytes.batch_runs([repeated_bytes.runs(t) for t in texts])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak + ask.nbytes + sure.nbytes < 4 * sum(map(len, texts))
    # Copies are known to be repeated at once; only the first of them is passed on.
    assert [len(s) > 0 for s in sure] == [i < 200 or i >= 1000 for i in range(1200)]
    assert [len(a) > 0 for a in ask] == [i < 1000 for i in range(1200)]
    assert {r["n"].as_py() for r in ask[0]} == {2} and {r["n"].as_py() for r in ask[999]} == {1}
