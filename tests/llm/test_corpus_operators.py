"""The corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import base64
import hashlib
import io
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import archives, fingerprints, licenses, mixing, near_duplicates, near_vectors, packing, passages, quality, sharding, tables
from ledgerline.llm.hashing import shingle_set
from ledgerline.session import shared_dir

TEXT = "doc_id long, text string"


def words(seed, n):
    """Invented words, the same for the same seed."""
    r = random.Random(seed)
    return [f"w{r.randrange(40_000)}" for _ in range(n)]


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}


def test_shingles_fold_ascii_case_and_white_space():
    assert len(shingle_set("a b c d e f")) == 2
    assert (shingle_set("One  two\nTHREE\tfour five") == shingle_set("one two three four five")).all()
    assert len(shingle_set("É x")) == 1 and (shingle_set("É x") != shingle_set("é x")).all()
    assert not len(shingle_set("")) and not len(shingle_set(None)) and not len(shingle_set(" \n "))


def test_near_duplicate_groups_equal_brute_force(spark):
    base = words(1, 400)
    rows = [(100 + i, " ".join([*base[:i * 7], f"edit{i}", *base[i * 7 + 1:]])) for i in range(30)]  # all near each other
    passage = words(2, 60)
    rows += [(200 + i, " ".join(passage + words(50 + i, 60))) for i in range(40)]  # share a passage only
    rows += [(1, "same words here"), (2, "Same  words HERE"), (3, None), (4, ""), (5, " "), (6, "same words"), (7, " ".join(base[:330]))]
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, TEXT)))
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert all(r["kept"] == (i == root[i]) and r["n_shingles"] == len(sets[i]) for i, r in found.items())


def test_documents_that_share_a_short_passage_seldom_meet(spark):
    passage = words(3, 20)
    rows = [(i, " ".join(passage + words(500 + i, 200))) for i in range(60)]
    rows += [(100 + i, " ".join(words(4, 200)[:200 - i])) for i in range(3)]  # near copies
    met = near_duplicates.across_groups(
        near_duplicates.postings(near_duplicates.signatures(spark.createDataFrame(rows, TEXT))).withColumn("root", F.col("doc")))
    docs = {r["doc"] for r in met.select("doc").distinct().collect()}
    assert docs >= {100, 101, 102} and len(docs) < 10
    meets = near_duplicates.marked(met)
    assert {r["id"] for r in spark.range(1000).filter(meets("id")).collect()} == docs


def test_texts_of_one_template_are_told_apart_by_their_rare_shingles(spark):
    def filled(seed, gaps):
        return " ".join(w if i % (200 // gaps) else f"gap{seed}x{i}" for i, w in enumerate(words(5, 200)))

    rows = [(i, filled(i, 8)) for i in range(20)] + [(100, filled(1, 8) + " more"), (101, filled(50, 2)), (102, filled(51, 2))]
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows}
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame([(i, i, t) for i, t in rows], "doc_id long, root long, text string")
    found = {(r["a"], r["b"]) for r in near_duplicates.possible(near_duplicates.rare_postings(docs, sum(map(len, sets.values())))).collect()}
    assert linked and found >= linked and len(found) < 2 * len(linked) + 10


def test_rows_without_id_stay_and_equal_rows_become_one(spark):
    text = " ".join(words(9, 80))
    rows = [(1, text), (1, text), (1, text), (2, text), (None, text), (None, "other words"), (3, "other words")]
    docs = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, TEXT), "")
    expected = [(1, text), (3, "other words"), (None, "other words"), (None, text)]
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(expected, key=str)
    assert passages.without_repeats(docs).count() == 4


def test_repeated_passages_and_their_removal(spark):
    passage = words(3, 70)
    rows = [(i, " ".join(words(10 + i, 40) + passage + words(30 + i, 40))) for i in range(6)]
    rows += [(10, " ".join(words(77, 120))), (11, None), (12, ""), (13, " ".join(passage[:30])), (14, " ".join(passage))]
    docs = spark.createDataFrame(rows, TEXT)
    found = {(r["doc_id"], r["first_word"], r["n_words"]) for r in passages.repeated_passages(docs).collect()}
    assert found == {(i, 40, 70) for i in range(6)} | {(14, 0, 70)}
    left = by_id(passages.without_repeats(docs))
    assert left[0]["text"] == rows[0][1] and set(left) == {*range(6), 10, 11, 12, 13}
    assert left[3]["text"].split() == words(13, 40) + words(33, 40)


def test_exactly_one_of_many_documents_keeps_a_shared_passage(spark):
    passage = words(4, 60)
    rows = [(i, " ".join(words(1000 + i, 30) + passage + words(2000 + i, 30))) for i in range(120)]
    left = by_id(passages.without_repeats(spark.createDataFrame(rows, TEXT)))
    assert left[0]["text"] == rows[0][1]
    assert all(left[i]["text"].split() == words(1000 + i, 30) + words(2000 + i, 30) for i in range(1, 120))


def test_a_passage_that_ends_in_a_frequent_line_is_found(spark):
    line, rows = words(5, 45), []
    for i in range(20):
        passage = words(100 + i, 15) + line
        rows += [(1000 * k + i, " ".join(words(3000 + 100 * k + i, 20) + passage + words(6000 + 100 * k + i, 20))) for k in range(2)]
    rows += [(5000 + i, " ".join(words(9000 + i, 20) + line + words(9500 + i, 20))) for i in range(200)]
    found = {(r["doc_id"], r["first_word"], r["n_words"], r["other_doc_id"]) for r in passages.repeated_passages(spark.createDataFrame(rows, TEXT)).collect()}
    assert found == {(i, 20, 60, 1000 + i) for i in range(20)} | {(1000 + i, 20, 60, i) for i in range(20)}


def test_a_long_run_of_one_word_is_reported_whole(spark):
    rows = [(i, " ".join(words(20 + i, 30) + ["again"] * 200 + words(40 + i, 30))) for i in range(2)]
    docs = spark.createDataFrame(rows, TEXT)
    assert {(r["doc_id"], r["first_word"], r["n_words"]) for r in passages.repeated_passages(docs).collect()} == {(0, 30, 200), (1, 30, 200)}
    assert by_id(passages.without_repeats(docs))[1]["text"].split() == words(21, 30) + words(41, 30)


def test_license_places_equal_a_plain_scan(spark):
    rows = [(1, "Released under the MIT License. Under\nthe-mit license!"), (2, "Apache License, Version 2.0 and CC BY-NC 4.0"),
            (3, None), (4, ""), (5, "the license under mit"), (6, "GNU General Public License, version 3"), (7, "é " * 3000 + "under the mit license")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, TEXT)))
    for doc_id, text in rows:
        tokens = re.findall(licenses.WORD, (text or "").lower())
        places = [i for phrase in licenses.PHRASES for i in range(len(tokens)) if tokens[i:i + len(phrase.split())] == phrase.split()]
        row = found[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(tokens), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places), max(places)) if places else (None, None))
    assert found[2]["base_labels"] == "apache-2,cc-by-nc" and found[6]["labels"] == "gpl-3" and found[3]["score"] == 0


def test_mix_meets_targets_and_limits(spark):
    r = random.Random(4)
    rows = [(i, "x " * r.randrange(200), f"s{i % 5}" if i % 11 else None) for i in range(3000)]
    mixed = [x.asDict() for x in mixing.mix_sources(spark.createDataFrame(rows, f"{TEXT}, source string")).collect()]
    assert len(mixed) == len(rows) and all(0 <= x["copies"] <= 3 for x in mixed)
    total = sum(x["size"] for x in mixed)
    targets = {x["source"]: x["target"] for x in mixed}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(x["size"] * x["copies"] for x in mixed if x["source"] == source) == pytest.approx(target, rel=0.02)
        assert target <= 3 * sum(x["size"] for x in mixed if x["source"] == source) * (1 + 1e-12)


def test_shards_move_rows_only_into_the_new_one(spark):
    rows = [(i, i * 2) for i in range(2000)]
    found = sharding.shard_records(spark.createDataFrame(rows, "key long, slot long"), "key", [1.0, 1.0, 2.0]).collect()
    sizes = [sum(r["shard"] == s for r in found) for s in range(3)]
    assert sizes == pytest.approx([500, 500, 1000], rel=0.15)
    assert all(r["grown_shard"] in (r["shard"], 3) for r in found)
    for shard, size in enumerate(sizes):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))


def test_packing_round_trip_and_fit(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i, " ".join(words(i, 5 + 37 * i % 900))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "<|endoftext|> it's  two　 spaces\n\n é 漢字 123"), (103, "word " * 5000), (104, "\n" * 300_000), (105, "a" + " " * 300_000 + "b")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, TEXT), os.path.join(folder, "byte_bpe_50k")).toPandas()
    reference = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        ids = np.concatenate(own.ids.to_list())
        assert ids.tolist() == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(zlib.crc32(np.array(x.ids, "<u4").tobytes()) == x.ids_crc32 for x in own.itertuples())
        assert (own.length[1:] == 1024).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 1024
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 1024 + 2


def test_best_two_fit_exchanges_the_smallest():
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)  # 6 + 3 leaves 1; 6 + 2 + 2 fills the bin
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_fingerprints_estimate_likeness(spark):
    base = words(5, 600)
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(base[:450] + words(6, 150))), (4, None), (5, "one")]
    found = by_id(fingerprints.fingerprint_stability(spark.createDataFrame(rows, TEXT)))
    assert found[1]["fingerprint"] == found[2]["fingerprint"] and found[1]["near_next"] == 1
    assert found[2]["near_next"] == pytest.approx(0.6, abs=0.1)  # 446 of 746 shingles
    edited = fingerprints.spliced("one", rows[0][1])  # the first follows the last
    assert edited == "onw" and found[5]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[4]["n_chars"] == 0 and len(found) == 5


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x\r\n\r\ny" * 9000)]
    found = by_id(archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == {1: ("revisit", 2), 3: ("revisit", 4)}.get(page_id, ("response", None))
        assert row["payload"] == (payload if row["record_type"] == "response" else None)


def test_zip64_directory_is_read():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        for i in range(66_000):  # more members than the plain end record can count
            package.writestr(f"{i}", b"")
        package.writestr("last", b"here")
    offset, length = archives.member_ranges(file, len(file.getvalue()))["last"]
    assert file.getvalue()[offset:offset + length] == b"here"


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(7)
    centre = r.standard_normal(16)
    table = [*r.standard_normal((300, 16)), *(centre + 0.1 * r.standard_normal((200, 16)))] + [centre] * 3
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0]), (906, [1.0, 2.0])]
    unit = np.array(table) / np.linalg.norm(table, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = by_id(near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    assert len(found) == len(rows) and [found[i]["n_links"] for i in range(len(table))] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(900, 905))
    assert found[906]["component_id"] == 905 and found[502]["component_id"] <= 300


def test_pairs_beside_a_large_group_of_vectors_are_linked(spark):
    r = np.random.default_rng(9)
    one = r.standard_normal((1500, 32))
    pairs = np.concatenate([one, one + 0.42 * r.standard_normal(one.shape)])  # most have a cosine just above 0.9
    table = np.concatenate([pairs, r.standard_normal(32) + 0.05 * r.standard_normal((1500, 32))])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    linked = (unit[:1500] * unit[1500:3000]).sum(axis=1) >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    found = by_id(near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    together = np.array([found[i]["component_id"] == found[i + 1500]["component_id"] for i in range(1500)])
    assert linked.sum() > 500 and together[linked].mean() >= 0.99
    assert len({found[i]["component_id"] for i in range(3000, 4500)}) == 1


def test_quality_grades_held_out_texts(spark):
    r = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        text, kind = words(i % 50, 40), i % 3
        text = [w.upper() + "!!" for w in text] if kind == 0 else [*text, "insult", "slur"] if kind == 1 else text
        r.shuffle(text)
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(kind > 0), int(kind == 1)))
    docs = spark.createDataFrame([*rows, (1000, None, "x"), (1001, "", "x")], f"{TEXT}, tail_probability string")
    known = spark.createDataFrame(labels[:450], "doc_id long, quality int, toxic int")
    graded = by_id(quality.grade_texts(docs, quality.train(docs, quality.rated(known)), quality.CLEAN))
    right = sum((graded[i]["tail_probability"] >= 0.5) == (i % 3 == 2) for i in range(450, 600))
    assert right >= 145 and len(graded) == 602
    assert quality.select_clean(docs, known.limit(0)).count() == 602  # without labels nothing is rejected


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], f"{TEXT}, source string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0 and passages.without_repeats(docs).count() == 0
    assert licenses.scan_licenses(docs).count() == 0 and mixing.emit_mix(docs).count() == 0
    assert fingerprints.fingerprint_stability(docs).count() == 0
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")).count() == 0
    assert sharding.shard_records(docs, "doc_id", [1.0]).count() == 0
    assert archives.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rows_without_ids_and_repeated_ids(spark):
    text = " ".join(words(12, 60))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame([(None, text), (1, text), (2, text)], TEXT)).collect()
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in found} == {(None, None, True), (1, 1, True), (2, 1, False)}
    pages = spark.createDataFrame([(None, "u", "same"), (7, "u", "same"), (None, None, None)], "page_id long, url string, html string")
    assert sorted((r["page_id"] or 0, r["record_type"]) for r in archives.archive_pages(pages).collect()) == [(0, "response")] * 2 + [(7, "response")]
    vectors = spark.createDataFrame([(None, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = near_vectors.near_vector_groups(vectors).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in found} == {(None, 0, None, True), (3, 1, 3, True), (4, 1, 3, False)}
    rows = [(1, "one text", "a", 5, 5), (1, "another text", "a", 5, 5), (2, "two words", "a", 5, 5), (None, "lost", "a", 5, 5)]
    mixed = mixing.emit_mix(spark.createDataFrame(rows, f"{TEXT}, source string, copies int, _id int")).collect()
    assert sorted(r["doc_id"] for r in mixed) == [1, 2] and {r["copies"] for r in mixed} == {5}


def test_grades_without_a_clean_text(spark):
    docs = spark.createDataFrame([(i, "good words" if i % 2 else "BAD!! BAD!!") for i in range(40)], TEXT)
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(40)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"] % 2 for r in quality.select_clean(docs, labels).collect()} == {1}


def test_repeated_windows_equal_a_plain_comparison(spark):
    r, shared = random.Random(21), [words(300 + i, 90) for i in range(6)]
    texts = []
    for i in range(60):  # pieces of shared passages of all lengths, some from the middle, among other words and short cycles
        parts = words(400 + i, r.randrange(40))
        for _ in range(r.randrange(4)):
            passage, start = r.choice(shared), r.randrange(60)
            parts += passage[start:start + r.randrange(10, 90)] + words(r.random(), r.randrange(3))
        texts.append(parts + ["a", "b", "b"] * r.choice([0, 0, 20, 40]))
    holders = {}
    for i, text in enumerate(texts):
        for start in range(len(text) - 49):
            holders.setdefault(tuple(text[start:start + 50]), []).append((i, start))
    expected = set()
    for places in holders.values():
        ids = {i for i, _ in places}
        if len(ids) > 1:
            expected |= {(i, start, min(ids) if i > min(ids) else max(ids)) for i, start in places}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], TEXT).repartition(4)
    assert expected and {tuple(r) for r in passages.repeated_windows(docs).collect()} == expected


def test_repeats_beside_repeated_ids_and_clashing_columns(spark):
    text = " ".join(words(31, 70))
    rows = [(1, text, 5, "x"), (2, text + " end", 5, "x"), (3, text, 5, "x"), (3, "another", 5, "x"), (4, text, 5, "x"), (4, text, 5, "x")]
    left = passages.without_repeats(spark.createDataFrame(rows, f"{TEXT}, _id int, _text string")).collect()
    assert sorted((r["doc_id"], r["text"], r["_id"], r["_text"]) for r in left) == [(1, text, 5, "x"), (2, "end", 5, "x"), (3, "another", 5, "x"), (3, text, 5, "x")]


def test_windows_are_merged_without_gathering_them(spark):
    found = [(1, 0, 9), (1, 1, 8), (1, 51, 7), (1, 102, 3), (2, 5, 1)]
    spans = passages.merged_spans(spark.createDataFrame(found, "doc_id long, start int, other long"))
    assert sorted(map(tuple, spans.select("doc_id", "start", "end", "other").collect())) == [(1, 0, 101, 7), (1, 102, 152, 3), (2, 5, 55, 1)]


def left_on_disk(spark, job):
    """What ``job`` gives, and the kinds of tables that it leaves in the shared folder."""
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    found = job().collect()
    return found, {name.rpartition("-")[0] for name in set(os.listdir(folder)) - before}


def test_repeated_passages_leave_only_what_their_result_reads(spark):
    shared = " ".join(words(41, 60))
    docs = spark.createDataFrame([(1, f"one {shared}"), (2, f"{shared} two"), (3, "three")], TEXT)
    found, left = left_on_disk(spark, lambda: passages.repeated_passages(docs))
    assert sorted(map(tuple, found)) == [(1, 1, 60, 2), (2, 0, 60, 1)]
    assert left == {"shared-windows"}


def test_shuffle_files_go_once_a_table_is_saved(spark):
    def removed():
        return spark.conf.get(tables.REMOVE_SHUFFLES)

    before, during = removed(), []

    class Watched:
        """A table whose writer notes the setting that it is written under."""
        sparkSession, schema = spark, spark.range(3).schema

        @property
        def write(self):
            during.append(removed())
            return spark.range(3).write

    assert tables.saved(Watched(), "watched").count() == 3
    assert during == ["true"] and removed() == before


def test_near_duplicate_groups_leave_only_what_their_result_reads(spark):
    text = words(51, 200)
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:195])), (3, "three")], TEXT)
    found, left = left_on_disk(spark, lambda: near_duplicates.near_duplicate_groups(docs))
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 1), (3, 3)}
    assert left == {"signatures", "components"}
