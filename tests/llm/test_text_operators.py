"""The text operators on small rows made up for the tests: brute force, round trips and odd rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import (
    chunks, common, decontamination, language, main_text, near_duplicates, packing, quality, repeated_bytes, surrogates, toxicity)
from reelrank.llm.labelled_pages import pages

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp string"
WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "lu", "mi") for b in ("na", "ro", "ti", "ves") for c in ("", "n", "sta")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, nulls, empty and blank texts, a long text, a repeated row and null ids.

    The column ``fp`` clashes with a name that an operator uses.
    """
    rng = random.Random(1)
    base, passage = _text(rng, 400), _text(rng, 70)
    texts = [base, base, base.replace("n ", "n  ", 3), _text(rng, 60) + " " + passage + " " + _text(rng, 60),
             _text(rng, 30) + " " + passage + " " + _text(rng, 50), None, "", " \n\t", "one", _text(rng, 9000), "aaaa" * 200, base]
    rows = [(i, t, "xx" if i % 3 else None, "s", None, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, base, None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_components_against_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(400 + i, 401 + i) for i in range(40)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = {r.node: r.root for r in common.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {x: find(x) for x in linked}


@pytest.mark.parametrize("crowd", [0, 150])
def test_fingerprint_links_against_all_pairs(spark, crowd):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(300)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)[:100]}
    centre = rng.getrandbits(64)  # many near copies of one text
    values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(crowd)}
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    got = {r.node: r.root for r in common.components(near_duplicates.links(frame)).collect()}
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    want = {r.node: r.root for r in common.components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == want


def test_near_duplicate_groups_and_filter(docs, no_docs):
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates.group(docs).select("doc_id", "component_id").collect())
    assert got[1, 0] == got[2, 0] == got[11, 0] == 1 and got[None, 0] == 1
    assert got[3, 3] == 2 and got[5, 5] == got[6, 5] == got[7, 5] == 1 and got[None, 5] == 1
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 8, 9, 10]
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("together", [repeated_bytes.TOGETHER, 1])
def test_repeated_bytes_against_brute_force(docs, no_docs, monkeypatch, together):
    """Also with names of more than one run compared by shuffled window hashes."""
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = Counter()
    for doc, t in rows:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[doc, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_bytes.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, got)) == want
    assert repeated_bytes.remove_repeats(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    found = {r.doc_id: r for r in chunks.repeated_passages(docs).collect()}
    assert {1, 2, 4, 11} <= found.keys() and not {0, 5, 6, 7, 8, 9} & found.keys()
    assert found[4].length > 150 and 3 in found[4].first_ids
    text = _text(random.Random(4), 500).encode()
    late = set((chunks.cuts(b"some more text" + text) - 14).tolist())
    assert set(chunks.cuts(text)[chunks.cuts(text) > chunks.BEFORE].tolist()) <= late
    assert chunks.repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("frequent", [0, 1e-3, 1])
def test_repeated_passages_against_plain_python(docs, monkeypatch, frequent):
    """With all, some and no repeated chunks taken as frequent."""
    monkeypatch.setattr(chunks, "FREQUENT", frequent)
    # Ids here are unique, as the first of equal ids is not defined.
    rows = sorted({r.doc_id: (r.text or "").encode() for r in docs.collect() if r.doc_id is not None}.items())
    first, want = {}, {}
    for doc, text in rows:
        ends, run = chunks.cuts(text).tolist(), None
        for a, b in zip([0, *ends], ends):
            if first.setdefault(text[a:b], (doc, a)) == (doc, a):
                run = None
                continue
            if run is None:
                run = (doc, a)
            want[run] = b - a + want.get(run, 0)
    frame = docs.sparkSession.createDataFrame([(d, t.decode()) for d, t in reversed(rows)], "doc_id bigint, text string")
    got = {(r.doc_id, r.start): r.length for r in chunks.repeated_passages(frame).collect()}
    assert got == {place: length for place, length in want.items() if length >= chunks.LEAST_RUN} and got


def test_passages_of_fifty_words_hold_enough_whole_chunks():
    rng = random.Random(12)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))

    def pieces(data):
        ends = chunks.cuts(data).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    found = 0
    for _ in range(500):
        passage = text(51)
        one, other = (pieces(f"{text(40)} {passage} {text(40)}".encode()) for _ in range(2))
        found += sum(map(len, set(one) & set(other))) >= chunks.LEAST_RUN
    assert found >= 495


def test_quality_counts_against_plain_python(docs, no_docs):
    def counts(text):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip("\t\n\v\f\r ")]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    odd = docs.sparkSession.createDataFrame([(50, "a b c a b c a\nx | y\nx | y\n\n\n é# <b>", "xx", "s", 1, "")], DOCS)
    rows = docs.union(odd)
    got = Counter((r.doc_id, *(r[c] for c in quality.COUNTS)) for r in quality.judge(rows).collect())
    assert got == Counter((r.doc_id, *counts(r.text)) for r in rows.collect())
    assert quality.judge(no_docs).count() == 0


def test_unusual_texts_fail_their_groups_limits(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, 200), "xx", "s", 1, "") for i in range(120)]
    rows.append((500, _text(rng, 200).replace(" ", "### "), "xx", "s", 1, ""))
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == set(range(120))


def test_each_measure_can_reject_a_text(spark):
    """Texts with few symbols, longer words, a repeated line or a repeated passage; another source uses symbols throughout."""
    rng = random.Random(11)
    lines = [["".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 6))) for _ in range(200)] for _ in range(240)]
    rows = [(i, " ".join(w), "xx", "s", 1, "") for i, w in enumerate(lines[:120])]
    rows += [(i, " ".join(w[:100]) + " |" * rng.randint(10, 60), "xx", "tables", 1, "") for i, w in enumerate(lines[120:], 120)]
    w = lines[0]
    odd = {"symbols": " ".join(w).replace(" ", " | ", 50), "word_length": " ".join(x + "qr" for x in w),
           "dup_lines": "\n".join([*w, *w[:4]]), "repeats": " ".join(w + w[:40])}
    rows += [(500 + i, t, "xx", "s", 1, "") for i, t in enumerate(odd.values())]
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert not kept & set(range(500, 504)) and len(kept & set(range(120))) == 120
    assert len(kept & {r[0] for r in rows if r[3] == "tables" and r[1].count("|") < 50}) >= 60


def test_benchmark_items_found_exactly_and_edited(spark, docs, no_docs):
    rng = random.Random(6)
    items = [(i, _text(rng, 25)) for i in range(20)] + [(98, None), (99, "")]
    edited = items[3][1].replace("n", "m", 4).replace(" ", "\n", 5).upper()
    rows = [(1, _text(rng, 80) + " " + items[2][1] + " " + _text(rng, 9)), (2, _text(rng, 50) + " " + edited), (3, _text(rng, 300)), (4, None)]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    held = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_items(held, bench).collect()}
    assert got.keys() == {(1, 2), (2, 3)}
    assert got[1, 2].distance == 0 and rows[0][1][got[1, 2].start:][:got[1, 2].length] == items[2][1]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(held, bench).collect()) == [3, 4]
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == docs.count()
    assert decontamination.find_items(no_docs, bench).count() == 0


def test_edit_distance_against_the_table():
    rng = random.Random(7)
    for _ in range(60):
        a, b = (bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.edit_distance(a, b)[0] == min(row)


def test_surrogates_keep_form_distinctness_and_coreference(docs, no_docs):
    """All personal data here is made up."""
    key = b"test"
    for kind, values in {
        "mail": [f"{a}.{n}@mail.example.com" for a in ("jo", "ana") for n in range(10, 60)],
        "phone": [f"+1 (212) 555-{n:04}" for n in range(200)], "card": [f"{4111111111111000 + n}" for n in range(200)],
        "ip": [f"10.0.{n}.7" for n in range(200)], "name": ["Anna", "Maria", "Laura", "Keller", "Kessler", "Иван", "Анна", "Смирнов"],
    }.items():
        out = [surrogates.surrogate(key, kind, v) for v in values]
        assert len(set(out)) == len(values) and not any(a == b for a, b in zip(out, values))
        if kind not in ("ip", "name"):
            assert [re.sub(r"\d", "9", re.sub("[a-z]", "a", v)) for v in out] == [re.sub(r"\d", "9", re.sub("[a-z]", "a", v)) for v in values]
    assert surrogates.surrogate(key, "name", "Anna").lower() in surrogates.GIVEN_NAMES[0]
    digits = [re.sub(r"\D", "", surrogates.surrogate(key, "phone", v)) for v in ("+1 (212) 555-0199", "+1 212 555 0199")]
    assert digits[0] == digits[1]
    text = "Frau Keller, jo.12@mail.example.com, +1 (212) 555-0199, again jo.12@mail.example.com"
    done, n = surrogates.replace(text, key)
    assert n == 4 and len(done) == len(text) and done.startswith("Frau ") and "jo.12@" not in done and "Keller" not in done
    before, after = docs.orderBy("doc_id", "text"), surrogates.with_surrogates(docs, key).orderBy("doc_id", "text")
    assert [r.text for r in before.collect()] == [r.text for r in after.collect()]
    assert surrogates.with_surrogates(no_docs, key).count() == 0


def test_packing_round_trip(docs, no_docs, tmp_path):
    import base64

    ranks = tmp_path / "bytes.tiktoken"  # a vocabulary of single bytes
    ranks.write_bytes(b"".join(base64.b64encode(bytes([b])) + f" {b + 2}\n".encode() for b in range(256)))
    pieces = packing.pack(docs, str(ranks)).toPandas()
    lengths = Counter((r.doc_id, len((r.text or "").encode()) + 1) for r in docs.collect())
    unique = pieces[pieces.doc_id.notna() & (pieces.doc_id != 3)].sort_values(["doc_id", "start"])
    for doc, own in unique.groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and lengths[doc, own.length.sum()] == 1
    assert pieces.length.sum() == sum(n * k for (_, n), k in lengths.items())
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= window.tier.iloc[0]
    assert packing.pack(no_docs, str(ranks)).count() == 0


def test_main_text_on_held_out_pages(spark):
    field = main_text.train(150)
    wrong = total = 0
    for page in pages(60, seed=77):
        chain = main_text.blocks(page)
        total += len(chain)
        wrong += sum(bool(label) != block[3] for label, block in zip(field.label(chain), chain))
    assert wrong <= 0.03 * total
    page = ('<nav><a href="/">menu</a></nav><article><h1>A &amp; B</h1><p>First\n  part<br>goes on.<p>Second.</article>'
            "<script>'</p>'</script><footer>&copy; x</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "page_id int, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows, field=field).collect()}
    assert got[1] == "A & B\nFirst part goes on.\nSecond." and got[2] == got[3] == ""


def test_languages_on_held_out_texts(spark, docs, no_docs):
    rng = random.Random(8)
    sounds = {"aa": ["lopa", "mina", "sola"], "bb": ["krch", "stzt", "brkt"]}
    rows = [(i, " ".join(rng.choice(sounds[lang]) for _ in range(30)), lang, "s", 1, "") for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    known = spark.createDataFrame(rows, DOCS)
    network = language.fit(known, stretches_each=300)
    found = language.identify(known, network).where(common.held_out()).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, network).collect()}
    assert odd[5] == odd[6] == odd[7] == "und"
    assert language.fit(no_docs) is None and language.identify(docs, None).where("lang_pred <> 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark, docs, no_docs):
    """The insults are made-up words."""
    rng = random.Random(9)
    rows = []
    for i in range(240):
        words = _text(rng, 60).split()
        if i % 3 == 0:
            words[rng.randrange(60)] = rng.choice(["grobzak", "fulwimp"])
            words[rng.randrange(60)] = rng.choice(["grobzak", "fulwimp"])
        rows.append((i, " ".join(words), "xx", "s", 1, "", int(i % 3 == 0)))
    known = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.fit(known.drop("toxic"), known.select("doc_id", "toxic"))
    got = toxicity.score(known, model).where(common.held_out()).collect()
    assert sum((r.toxicity >= 0.7) == bool(r.toxic) for r in got) >= 0.9 * len(got)
    scored = toxicity.score(docs, model)
    assert scored.count() == docs.count() and scored.where(F.col("toxicity").isNull() | (F.col("toxicity") > 1)).count() == 0
    assert toxicity.score(no_docs, toxicity.fit(no_docs, known.select("doc_id", "toxic"))).count() == 0


def test_toxic_stems_that_ordinary_texts_use_now_and_then():
    """The stem is made up; toxic texts hold it in a tenth of their words, one in five of the others once."""
    rng = random.Random(10)
    examples = []
    for i in range(900):
        toxic = i % 4 == 0
        words = _text(rng, 120).split()
        for _ in range(12 if toxic else i % 5 == 0):
            words[rng.randrange(120)] = rng.choice(WORDS) + "grobzak" + rng.choice(WORDS)
        examples.append((" ".join(words).encode(), int(toxic)))
    model = toxicity.train(examples[:600])
    compressors = toxicity._compressors(model)
    flagged = [np.dot(model.weights, toxicity._features(t, *compressors)) > 0 for t, _ in examples[600:]]
    assert sum(f == bool(y) for f, (_, y) in zip(flagged, examples[600:])) >= 0.97 * 300
