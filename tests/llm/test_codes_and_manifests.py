"""Pieces, vector codes and manifests against plain versions. All texts are made up for the tests."""

import hashlib
import os
import random
from math import floor

import numpy as np
import pytest

from ledgerline.llm import jobs, manifest, pieces, vector_codes


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(model):
    sentencepiece = pytest.importorskip("sentencepiece")
    reference = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as f:
        codec = pieces.PieceCodec(f.read())
    r, known = random.Random(3), list(codec.ids)
    odd = ["  ", "\n", "\0", "é", "漢", "한", "▁", "\U0001f600", " " * 17, "\r\n", "ﬁ", "<s>", "<0x41>"]
    texts = ["", " ", "a" * 5000, " " * 5000, "\n" * 5000, "漢字" * 3000, "once upon a time " * 500]
    texts += ["".join(r.choice(odd) if r.random() < 0.3 else r.choice(known).replace("▁", " ") for _ in range(r.randrange(30))) for _ in range(3000)]
    for text in texts:
        assert codec.encode(text).tolist() == reference.encode(text)


def test_merging_by_scores_without_a_model():
    encoder = pieces.MergeEncoder({"a": 0, "b": 0, "c": 0, "ab": -2, "bc": -1, "abc": -3})
    for text in ("abc", "abab", "aabcbc", "xbcx", "abx", "cab"):
        assert encoder.split(text) == encoder.merge(text)
    assert encoder.split("abc") == ["abc"] and encoder.split("abb") == ["ab", "b"]
    assert pieces.MergeEncoder({}).split("xy") == ["x", "y"] and encoder.split("") == []


def test_texts_come_back_from_their_pieces(spark, model):
    rows = [(1, "One  text\nwith é and 漢字."), (2, None), (3, ""), (4, " leading"), (4, " leading"), (None, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    found = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in found) == sorted((str(i), t or "") for i, t in rows)
    at_once = pieces.encode_texts(docs, model, decoded=True).collect()
    assert sorted((str(r["doc_id"]), r["decoded"]) for r in at_once) == sorted((str(i), t or "") for i, t in rows)
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def plain_codebooks(rows):
    """(codes, errors, codebooks) by comparing every part with every entry."""
    table = {i: [floor(4096 * x) for x in v] for i, v in sorted(rows)}
    size = len(next(iter(table.values()))) // 8
    part = lambda v, p: v[p * size:(p + 1) * size]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, p) for v in list(table.values())[:16]] for p in range(8)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(part(v, p), books[p][e]), e))
    for _ in range(6):
        groups = [{} for _ in range(8)]
        for v in table.values():
            for p in range(8):
                groups[p].setdefault(nearest(v, p), []).append(part(v, p))
        for p in range(8):
            for e, members in groups[p].items():
                books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    codes = {i: [nearest(v, p) for p in range(8)] for i, v in table.items()}
    return codes, {i: sum(far(part(v, p), books[p][codes[i][p]]) for p in range(8)) for i, v in table.items()}, books


@pytest.mark.parametrize("width, scale", [(24, 1.0), (8, 1.0), (64, 3e9)])
def test_vector_codes_equal_plain_comparison(spark, width, scale):
    r = np.random.default_rng(width)
    rows = [(i * 7 % 311, [float(np.float32(x)) for x in scale * v]) for i, v in enumerate(r.standard_normal((311, width)))]
    rows[5:9] = [(i, rows[4][1]) for i, _ in rows[5:9]]  # ties
    odd = [(1000, None), (1001, [float("nan")] * width), (1002, [None, *[1.0] * (width - 1)]), (1003, [float("inf")] * width)]
    vectors = spark.createDataFrame([(i, v, i % 3 or None) for i, v in rows + odd], "vec_id long, embedding array<float>, label int").repartition(3)
    codebooks = vector_codes.fit_codebooks(vectors)
    codes, errors, books = plain_codebooks(rows)
    assert codebooks.components() == [x for book in books for entry in book for x in entry]
    found = {row["vec_id"]: row for row in vector_codes.compress_vectors(vectors, codebooks).collect()}
    assert {i: row["code"] for i, row in found.items()} == {i: bytes(c).hex() for i, c in codes.items()}
    assert {i: row["error"] for i, row in found.items()} == {i: e if e < 2**63 else None for i, e in errors.items()}


def test_errors_add_up_by_label(spark, scratch):
    rows = [(i, [float(i % 5), 0.5] * 4, None if i % 4 == 0 else i % 2) for i in range(40)] + [(None, [1.0] * 8, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.compressed_vectors(spark, scratch).collect()
    label = {i: l for i, _, l in rows}
    assert len(found) == 41 and len({r["codebooks_sha256"] for r in found}) == 1
    for row in found:
        assert row["label_error"] == sum(r["error"] for r in found if label[r["vec_id"]] == label[row["vec_id"]])


def test_an_empty_table_has_no_codes(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(none, vector_codes.fit_codebooks(none)).count() == 0


def plain_tree(digests):
    """(root, siblings on the way up for each leaf)"""
    paths, nodes, spot = [""] * len(digests), digests, list(range(len(digests)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for leaf, at in enumerate(spot):
            paths[leaf] += "".join(d for i, d in enumerate(runs[at // 8]) if i != at % 8)
        nodes, spot = [sha("".join(run)) for run in runs], [at // 8 for at in spot]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    rows = [(i, "large", sha(f"a{i}")) for i in range(583)] + [(i, None, sha(f"b{i}")) for i in range(9)]
    rows += [(1, "one", sha("c")), (2**62 + 1, "é", sha("d")), (None, "é", sha("e")), *[(i, f"g{i}", sha(f"g{i}")) for i in range(9)]]
    changed = {(5, "large"), (2**62 + 1, "é"), (8, None)}
    records = spark.createDataFrame([(k, g, d, sha("x") if (k, g) in changed else d) for k, g, d in rows], "key long, group string, digest string, found string")
    found = {r["leaf"]: r for r in manifest.build_manifest(records.repartition(4)).collect()}
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees, order = {}, {}
    for group in groups:
        order[group] = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0]))
        trees[group] = plain_tree([d for _, _, d in order[group]])
    root, upper = plain_tree([trees[g][0] for g in groups])
    assert len(found) == len(rows)
    for group, last in zip(groups, upper):
        for (key, _, digest), path in zip(order[group], trees[group][1]):
            row = found[digest]
            assert (row["key"], row["subroot"], row["root"], row["proof_sha256"]) == (key, trees[group][0], root, sha(path + last))
            assert row["verified"] == ((key, group) not in changed) == (row["folded_root"] == root)
            if (key, group) in changed:
                swapped = [sha("x") if d == digest else d for _, _, d in order[group]]
                assert row["folded_root"] == plain_tree([plain_tree(swapped)[0] if g == group else trees[g][0] for g in groups])[0]


def test_record_digests_tell_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "é-")], "a long, b string, c string")
    assert row.select(manifest.record_digest([row.a, row.b, row.c])).first()[0] == sha("2:12-3:é-")


def test_an_empty_dataset_has_an_empty_manifest(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "key long, group string, digest string, found string")).count() == 0
