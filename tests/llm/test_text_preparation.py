"""The text operators against plain Python versions, on rows that the tests make up."""

from __future__ import annotations

import base64
import bz2
import gzip
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from retentio.llm import (
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    neighbours,
    packing,
    personal_data,
    secrets,
    toxicity,
)
from retentio.llm.subwords import WordTokenizer
from retentio.oracle import duckdb_frame, frames_differ

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string"
WORDS = "the river runs past old mills and seven stone bridges before it meets sea".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty and very long texts, copies, a repeated row, nulls elsewhere and clashing column names."""
    base = prose(1, 200)
    texts = [None, "", "  \n\t", base, base.replace(" ", "  "), base.replace("river", "lake", 2), prose(2, 9000),
             "short one", "short one", "é ß 字 \x1c   don't!", prose(3, 40), prose(3, 40)]
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 3}", 0, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_word_by_word_ids_equal_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, parts = Tokenizer.from_file(path), WordTokenizer(open(path, encoding="utf-8").read())
    for text in ("", "a\x1cb", "Don't <|endoftext|> É é ² ½ 中文 字!!! __a__ I'm'll ﬁ İ ẞ x\x85y", prose(5, 50)):
        assert np.frombuffer(parts.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps_or_losses(odd_docs):
    rows = packing.pack(odd_docs, capacity=256).toPandas()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in texts_of(odd_docs).items():
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        for r in rows[rows.doc_id == doc_id].itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]]
        assert group.length.sum() <= 256
    assert rows.sequence_id.nunique() <= math.ceil(rows.length.sum() / 256) + 1


def test_exact_copies_agree_with_one_grouping(spark, data_dir):
    got = exact_dedup.copies_of_documents(spark, f"{data_dir}/odd")
    want = duckdb_frame(f"{data_dir}/odd", exact_dedup.COPIES_OF_DOCUMENTS_SQL, ["documents"])
    assert not frames_differ(got, want, ["doc_id"])


def test_one_row_of_each_text_stays(odd_docs, no_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7, 9, 10]
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_personal_data_equals_plain_patterns():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("ab@.@.1234567890 +-()_ß\n") for _ in range(rng.randrange(60)))
        found = [s for s in personal_data.pattern_spans(text) if s[0] in ("email", "phone")]
        want = [("email", *m.span()) for m in
                re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                 if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert found == want


def test_field_finds_a_phone_number_in_another_form(spark):
    # Made-up number.
    docs = spark.createDataFrame([(1, "please call (020) 555-0199 today"), (2, None)], "doc_id long, text string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans == {1: ["phone_like"], 2: []}


def test_field_finds_addresses_without_digit_or_at_sign(spark):
    # Made-up addresses.
    forms = ["jo.lee(at)mail.example", "info[at]example.org", "office(at)example.net"]
    rows = [*enumerate(f"{prose(6, 9)}\nplease write to {form} today" for form in forms), (3, " ".join(WORDS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, rows[r.doc_id][1][s.start:s.end]) for s in r.spans]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: [("email_like", form)] for i, form in enumerate(forms)} | {3: []}


def test_near_copies_share_a_class(odd_docs, no_docs):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_copies(odd_docs).collect()}
    assert classes == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 10}
    assert near_dedup.near_copies(no_docs).count() == 0


def bag(text: str) -> Counter:
    """The five-word shingles of a text."""
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_near_copies_of_one_text_are_linked_as_by_brute_force(spark):
    """Edited copies of one text, most of them less similar to each other than the threshold."""
    rng, base = random.Random(5), prose(4, 200).split()
    texts = []
    for i in range(120):
        words = list(base)
        for place in rng.sample(range(200), rng.randrange(2, 9)):
            words[place] = f"edit{i}x{place}"
        texts.append(" ".join(words))
    bags, classes = [bag(t) for t in texts], list(range(120))
    for i in range(120):
        for j in range(i):
            if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    assert 5 < len(set(classes)) < 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert found == dict(enumerate(classes))


def test_signatures_estimate_weighted_jaccard():
    rng = random.Random(2)
    first = [prose(i, 120) + " again and again" * rng.randrange(30) for i in range(60)]
    second = [t.replace("stone", "brick", 4) for t in first]

    hashes, owner, occurrence = near_dedup.shingles(first + second)
    last = np.append(occurrence[1:] == 0, True)
    slots = near_dedup.signatures(hashes[last], owner[last], occurrence[last] + 1, 120)
    errors = [(slots[i] == slots[60 + i]).mean()
              - (bag(a) & bag(b)).total() / (bag(a) | bag(b)).total() for i, (a, b) in enumerate(zip(first, second, strict=True))]
    assert abs(np.mean(errors)) < 0.02


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[300:340] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [math.nan] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0")).toPandas()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:20]
        hits += len(set(want) & set(found[found.query_id == q].vec_id))
    assert hits >= 0.9 * 20 * 30 and len(found) == 600


def test_mix_meets_targets_and_takes_no_document_thrice(odd_docs, no_docs):
    taken = mixing.words_taken(odd_docs).toPandas()
    assert len(taken) == 13 and (taken.taken <= 2 * taken["size"]).all()
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    words = sum(len(re.findall(mixing.WORD, r.text)) for r in mixed.collect())
    assert words == taken.taken.sum()
    assert mixing.words_taken(no_docs).count() == 0


def test_mix_places_documents_without_their_texts(odd_docs, monkeypatch):
    placed, running_total = [], mixing.running_total

    def watched(df, *rest):
        placed.append(df.schema.simpleString())
        return running_total(df, *rest)

    monkeypatch.setattr(mixing, "running_total", watched)
    mixing.mix(odd_docs)
    assert placed
    assert not [columns for columns in placed if "text:" in columns]


def test_permutation_is_one():
    for size in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_licenses_in_any_case_and_nearly_word_for_word(spark):
    rows = [(1, "ALL Rights reserved. x cc-by"), (2, "licensed under the apache license version two 2.0"), (3, None)]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p.first) for p in found[1].places if p.exact] == [("cc-by", 4), ("reserved", 0)]
    assert "apache-2.0" in {p.label for p in found[2].places}
    assert found[3].n_words == 0 and found[3].places == []


def test_licenses_that_differ_in_one_word_are_told_apart(spark):
    texts = {
        "Released under the Apache License": set(),
        "Released under the MIT License": {"mit"},
        "Licensed under the Example License version 2.0": set(),
        "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.0": set(),
        "Licensed under CC BY-SA 4.0": {"cc-by", "cc-by-sa"},
        "Licensed under CC BY-NC 4.0": {"cc-by", "cc-by-nc"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License": {"cc-by"},
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {p.label for p in r.places} for r in found} == dict(enumerate(texts.values()))


def test_notices_are_found_wherever_enough_of_their_words_stand(spark):
    """Every block of every text against every notice, compared word set by word set."""
    rng = random.Random(5)
    whole_license = " ".join(f"term{rng.randrange(150)}" for _ in range(400))  # Made up, as long as a full license.
    notices = {whole_license: "long", "one two three four five six": "short", "five six seven eight nine ten": "other"}
    texts = []
    for _ in range(60):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(700))]
        for notice in rng.sample(list(notices), 2):
            part = [w for w in notice.split() if rng.random() < rng.choice((0.7, 0.97))]
            words[(at := rng.randrange(len(words) + 1)):at] = part
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {p.label for p in r.places} for r in licenses.find_licenses(docs, notices, {}).collect()}
    want = {}
    for i, text in enumerate(texts):
        words, want[i] = text.split(), set()
        for notice, label in notices.items():
            wanted, step = set(notice.split()), 384 if label == "long" else 24
            if any(len(wanted & set(words[at:at + 2 * step])) >= 0.8 * len(wanted) for at in range(0, len(words), step)):
                want[i].add(label)
    assert found == want and {"long", "short", "other"} <= set().union(*want.values())
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_long_nests_of_escapes_take_one_pass():
    secret = "".join(f"%{ord(c):02X}" for c in "password=hunter22x")  # Made-up credential.
    for nested in (secret.replace("%", "%25252525"), secret.replace("%", "\\u005cu0025"), secret.replace("%", "%%32%35")):
        assert secrets.secret_spans(f"é {nested}")[-1] == ("decoded_assign", 2, 2 + len(nested))
    started = time.monotonic()
    long = "%" + "25" * 500_000
    assert secrets.secret_spans(f"{long} {secret}")[-1] == ("decoded_assign", len(long) + 1, len(long) + 1 + len(secret))
    assert secrets.secret_spans("%C3%A9%20" + secret) == [("decoded_assign", 9, 9 + len(secret))]
    assert time.monotonic() - started < 60


def test_secrets_behind_layers_map_back():
    # Made-up credential.
    inner = "password=hunter22x"
    packed = base64.b64encode(gzip.compress(inner.encode())).decode()
    assert secrets.secret_spans(f"q {packed} z") == [("decoded_assign", 2, 2 + len(packed))]
    assert secrets.secret_spans(f"{inner} %2525") == [("assign", 0, 18)]
    assert secrets.secret_spans("") == []


def test_every_place_of_a_repeated_notice_is_found(spark):
    notice = "Released under the MIT License"
    text = f"{notice} {prose(8, 300)} {notice} {prose(9, 300)} {notice}"
    found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    places = [(p.first, p.last) for p in found.places if p.label == "mit"]
    assert len(places) == 3 and all(a <= at <= b for (a, b), at in zip(places, (0, 305, 610), strict=True))


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def test_secrets_are_found_at_every_place_of_the_same_layer():
    inner = b"password=hunter22x"  # Made-up credential.
    blocks = [encoded(inner), encoded(inner), encoded(gzip.compress(inner))]
    text = " and ".join(blocks)
    starts = [0, len(blocks[0]) + 5, 2 * len(blocks[0]) + 10]
    assert secrets.secret_spans(text) == [("decoded_assign", s, s + len(b)) for s, b in zip(starts, blocks, strict=True)]


def test_secrets_deep_or_late_in_compressed_data_are_found():
    inner = b"password=hunter22x"  # Made-up credential.
    late = encoded(gzip.compress("é, ".encode() * 6_000_000 + inner))
    deep, members = inner, encoded(gzip.compress(b"first, ") + gzip.compress(inner))
    for _ in range(12):
        deep = gzip.compress(deep)
    spaced = encoded(bz2.compress(b"password" + b" " * 9_000_000 + b"=hunter22x"))
    for block in (late, encoded(deep), members, spaced):
        assert secrets.secret_spans(block) == [("decoded_assign", 0, len(block))]


def test_secrets_are_found_beside_unusual_characters():
    # Made-up credential.
    for other in ("\xa0", "\ufeff", "\u200b", "\xad", "\f"):
        block = encoded(f"{other}\npassword=hunter22x".encode())
        assert secrets.secret_spans(block) == [("decoded_assign", 0, len(block))]
    block = encoded(b"\xff\npassword=hunter22x")
    assert secrets.secret_spans(block) == [("decoded_assign", 0, len(block))]


def test_folding_spells_out_signs_and_takes_very_long_words():
    assert toxicity.fold("A l0ser, 42 m0r0n!") == toxicity.fold("a loser moron")
    long_word = "a" * 300_000  # Made up: a text without any space.
    assert toxicity.fold(long_word) == f" {long_word} "


def test_toxicity_is_learned_and_folded(spark):
    # Made-up texts and labels.
    rows = [(i, f"you are a 1D10T and a zorbling {i}" if i % 3 == 0 else prose(i, 20)) for i in range(150)]
    docs = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i for i in range(150) if i % 3} | {900}
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
