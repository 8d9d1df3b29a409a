"""Fill-in-the-middle order, SentencePiece ids and whole-number clusters against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from retentio.llm import centroids, infilling, pieces

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up rows: column names that the operators use themselves, and nulls in them.
SCHEMA = "doc_id long, text string, row string, cut string, ids string, n long"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Null, empty, white space alone, marks, repeats, other scripts, and one very long text."""
    rng = random.Random(5)
    letters = " ▁  \n\tab<s>0x41 the ing\x00é字😀ﬁ \x1cER"
    made = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(150)]
    return [None, "", "  \n ", "a <P> b", "x<S>", "<", "< P>a <", "same words", "same words",
            "a b\n" * 200_000, "x" * 60_000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None, "x", None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id at all", None, None, None, None)], SCHEMA)


def test_infilling_equals_cutting_unit_by_unit(docs, texts):
    got = infilling.rearrange(docs, rearranged=90, suffix_first=60)
    got = got.withColumn("again", infilling.restored(got["output"], got["form"])).collect()
    assert len(got) == len(texts) + 2
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    for row in got:
        text, units = row.row.text or "", UNIT.findall(row.row.text or "")
        digest = sha256(f"42:{'' if row.row.doc_id is None else row.row.doc_id}")
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
        plain = not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90
        form = "plain" if plain else "spm" if draws[3] % 100 < 60 else "psm"
        assert (row.n, row.form, row.again) == (len(units), form, text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        assert row.output == {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
                              "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]


def test_units_of_a_text_in_sections_equal_those_of_the_whole(monkeypatch):
    rng = random.Random(2)
    for section in (1, 7, 40):
        monkeypatch.setattr(infilling, "SECTION", section)
        for _ in range(300):
            text = "".join(rng.choices("ab \n", k=rng.randrange(90)))
            assert infilling.unit_ends(text) == [m.end() for m in UNIT.finditer(text)]


def test_pieces_equal_those_of_the_library_and_read_back(docs, texts):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = pieces.decode(pieces.encode(docs, read_back=True).withColumnRenamed("decoded", "at_once")).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        want = library.encode(row.row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.as_library
        assert row.decoded == row.at_once == library.decode(want)


def test_cutting_into_words_changes_no_ids(texts, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    by_words = pieces.PieceEncoder(model)
    for words in pieces.WORDS[1:]:
        monkeypatch.setattr(pieces, "WORDS", [words])
        coarser = pieces.PieceEncoder(model)
        assert all(coarser.encode(text) == by_words.encode(text) for text in texts[1:9] + texts[11:])


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert infilling.rearrange(none).count() == 0
    assert pieces.decode(pieces.encode(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster(vectors).count() == 0


def plain_clusters(ids: list[int], vectors: np.ndarray, clusters: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Textbook rounds in whole numbers: nearest centroid, then the floored mean."""
    centres = vectors[np.argsort([sha256(f"3:{i}") for i in ids], kind="stable")[:clusters]]
    for turn in range(rounds + 1):
        apart = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if turn < rounds:
            centres = np.array([vectors[nearest == k].sum(axis=0) // max((nearest == k).sum(), 1)
                                if (nearest == k).any() else centre for k, centre in enumerate(centres)])
    return nearest, apart.min(axis=1)


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_equal_plain_rounds(spark, count):
    rng = np.random.default_rng(count)
    floats = (rng.normal(size=(count, 6)) + rng.integers(0, 3, size=(count, 1))).astype("float32")
    floats[count // 2:] = floats[:count - count // 2]  # every vector twice, so that centroids and distances tie
    odd = [(9000, None), (9001, []), (9002, [1.0] * 5), (9003, [None, *[1.0] * 5]), (9004, [float("nan")] * 6),
           (9005, [float("-inf")] * 6)]
    rows = [*((i, [float(x) for x in v]) for i, v in enumerate(floats)), *odd]
    table = spark.createDataFrame([(*row, None, "x") for row in rows],
                                  "vec_id long, embedding array<float>, cluster int, vector string")
    got = centroids.cluster(table, components=6, clusters=5, rounds=7).orderBy("vec_id").toPandas()
    whole = np.floor(floats.astype(float) * 1024).astype(int)
    nearest, apart = plain_clusters(list(range(count)), whole, 5, 7)
    assert got.vec_id.tolist() == list(range(count))
    assert got.cluster.tolist() == nearest.tolist()
    assert got.distance.tolist() == apart.tolist()
    assert ((whole - np.stack(got.centroid)) ** 2).sum(axis=1).tolist() == apart.tolist()


def test_repeated_and_missing_ids_are_clustered_like_any_row(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 1.0]), (2, [0.1, 1.0])]
    got = centroids.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                            components=2, clusters=2)
    assert sorted((r.vec_id or 0) for r in got.collect()) == [0, 1, 1, 2]


def test_components_too_large_for_exact_distances_stop_the_job(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="scale the vectors down"):
        centroids.cluster(table, components=2)
