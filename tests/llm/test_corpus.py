"""The corpus operators on small made-up rows, odd ones included, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from lexispark.llm import near_duplicates as near_copies
from lexispark.llm.chunk_dedup import exact_copies
from lexispark.llm.line_dedup import line_words, one_edit, remove_repeated_lines
from lexispark.llm.line_quality import MEASURES, judge_lines, measure
from lexispark.llm.near_duplicates import band_keys, near_duplicates, similarity, weighted_runs
from lexispark.llm.quality_classifier import isotonic, score_quality
from lexispark.llm.sequence_packing import WindowPacker, pack_documents
from lexispark.llm.source_mix import mix_sources
from lexispark.llm.token_files import ids_crc32, read_token_files, write_token_files
from lexispark.llm.toxicity import WordWeights, clause_weights, score_toxicity
from lexispark.llm.web_archives import read_archives, read_record, write_archives
from lexispark.llm.word_tokenizer import WordTokenizer
from lexispark.session import new_output_dir

PROSE = "The river rose over the meadow at night. " * 2 + "Nobody in the village had seen it so high before, said the miller."
LONG = " ".join(f"word{k} of the long story." for k in range(3000))
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " digest string, plan string, kept string, removed string, size string, row string, mix string"
)
# Made-up rows: nulls in any column, empty and long texts, repeated rows, an id used twice, columns named like inner ones.
TEXTS = [
    (1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE.replace("river", "brook")), (4, None), (5, ""), (6, " \n\t "), (None, PROSE), (7, LONG),
    (8, LONG.replace("word9 ", "WORD ")), (9, "One two three four five six seven.\nShort."), (10, "One two three four FIVE six eight.\nShort."),
    (10, "Another text with the same number."), (None, None), (11, "Zeile eins der Seite ist hier zu lesen.\n\n\nZeile  zwei da."),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", None if i in (4, 9) else f"s{(i or 0) % 3}", len(t or ""), *["x"] * 7) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (5, 0), (7, 1), (9, 0), (None, 1), (99, None)], "doc_id long, label int")


def words(line: str) -> tuple[str, ...]:
    return tuple(w.decode() for w in line.lower().encode().split())


def test_line_quality_counts_match_plain_ones(docs):
    judged = judge_lines(docs).select("text", "quality.*").collect()
    assert len(judged) == len(TEXTS)
    for r in judged:
        own = (r.text or "").encode().split()
        runs = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        covered = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 5)} if len(runs) < 500 else None
        assert r.n_words == len(own) and r.word_chars == sum(len(w.decode()) for w in own)
        assert covered is None or r.n_repeat_words == len(covered)
        assert not (r.base_failed and r.kept)


def test_lines_of_unicode_blanks_have_words():
    counts = dict(zip(MEASURES.names, measure("\u00a0\n\u3000\n\u00a0\n \t\n \t\n" + "w\u00a0x " * 24)))
    assert (counts["n_words"], counts["n_dup_lines"], counts["n_failed_lines"], counts["n_clean_words"]) == (27, 1, 3, 24)


def test_failing_lines_are_cut():
    menu, legal = "Home | News | Sport | Weather | About", "Copyright 2020, all rights reserved."
    assert measure("\n".join([menu, PROSE, legal]))[-1] == PROSE


def test_mix_meets_targets_and_repeats(spark, docs):
    rows = [(k, "w " * (k % 40 + 1), "abcd"[k % 4] if k % 4 else None) for k in range(4000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4))
    by_source = mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target"))
    assert all(abs(r.taken - r.target) <= 40 for r in by_source.collect())
    assert mixed.agg(F.max("mix.copies")).first()[0] <= 2
    one, two = ({(r.doc_id, r.mix.copies) for r in mix_sources(docs).collect()} for _ in range(2))
    assert one == two


def test_repeated_lines_match_comparison_of_all_pairs(docs):
    cleaned = remove_repeated_lines(docs.filter("doc_id != 10 OR text LIKE 'One%'"))
    rows = sorted({(-1 if r.doc_id is None else r.doc_id, r.text or "", tuple(r.line_dedup.removed)) for r in cleaned.collect()})
    earlier: list[tuple[str, ...]] = []
    for _, text, removed in rows:
        for k, line in enumerate(text.split("\n")):
            if own := words(line):
                assert (k in removed) == any(own == e or near(own, e) for e in earlier), line[:80]
                earlier.append(own)


def test_repeated_rows_keep_lines_that_they_hold_first(spark):
    first, second, third = (f"{start} by the quiet river" for start in ("The old mill stands", "A new inn opened", "The old mill stood"))
    rows = [(None, second), (None, second), (1, first), (1, first), (2, third), (3, first)]
    cleaned = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((r.doc_id or 0, r.line_dedup.removed) for r in cleaned.collect())
    assert found == [(0, []), (0, []), (1, []), (1, []), (2, [0]), (3, [0])]
    assert not one_edit(line_words(first), line_words(first))


def near(a: tuple[str, ...], b: tuple[str, ...]) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) < 5 or len(long) - len(short) > 1:
        return False
    if len(long) == len(short):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_toxic_clauses_weigh_by_what_surrounds_them():
    weights = WordWeights({"fool": 4.0})
    plain, aimed, denied, told = (sum(clause_weights(t, weights)) for t in ("a fool", "you fool", "you are no fool", "he said a fool came"))
    assert aimed > plain > told > 0 and denied < aimed / 2
    assert not clause_weights("they kill time", WordWeights({})) or clause_weights("we kill time", WordWeights({})) == []


def test_classifiers_learn_and_keep_every_row(spark, docs, labels):
    # Made up: insulting texts are toxic, symbol-laden ones are poor.
    rows = [(k, f"Some plain words about topic {k}. " * 3 + ("You blockhead and dunce." if k % 3 == 0 else "#### $$ %% " * 9 * (k % 3 == 1))) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    seen = table.filter("doc_id < 600")
    toxic = score_toxicity(table, seen.selectExpr("doc_id", "int(doc_id % 3 = 0) AS label")).filter("doc_id >= 600")
    assert toxic.filter("(toxicity >= 0.5) = (doc_id % 3 = 0)").count() >= 295
    good = score_quality(table, seen.selectExpr("doc_id", "int(doc_id % 3 != 1) AS label")).filter("doc_id >= 600")
    assert good.filter("(score >= 0.5) = (doc_id % 3 != 1)").count() >= 295
    for few in (labels, labels.limit(0)):
        assert score_toxicity(docs, few).filter("toxicity BETWEEN 0 AND 1").count() == len(TEXTS)
        assert score_quality(docs, few).filter("score BETWEEN 0 AND 1").count() == len(TEXTS)


def test_isotonic_fit_pools_what_is_out_of_order():
    assert isotonic(np.array([0.0, 2, 1, 4]), np.array([4.0, 4, 4, 4])).tolist() == [0, 0.375, 0.375, 1]


def test_archives_give_back_every_page(spark):
    page = "<p>é" + "x" * 2000
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", page), (6, "u", page + "\r\n\r\n")]
    folder = new_output_dir(spark, "archive-test")
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    found = {r.page_id: r for r in read_archives(index, folder).collect()}
    assert all(read_record(folder, r.file, r.frame, r.offset) == tuple(found[r.page_id]) for r in index.collect())
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id in (1, None) else ("response", None))
        assert r.payload == (None if r.record_type == "revisit" else data)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    odd = ["a  b", " a\n\n\nb. c,", "x\0y.", "a ", "\n", "it's, 'S", "1. 2, ab..", "é. ́", "a  b", "<|endoftext|> A", "..., ,.", "İ ΣΑΣ", ""]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain = WordTokenizer(path), Tokenizer.from_file(path)
    odd += [f"a {t.content}b{t.content} . c{t.content}, {t.content}" for t in plain.get_added_tokens_decoder().values()]
    texts = odd + [t for _, t in TEXTS if t]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:50]


def test_token_files_round_trip(spark, docs):
    path, file = new_output_dir(spark, "token-test"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, path, file)
    rows = read_token_files(spark, path).withColumn("crc", ids_crc32("ids")).orderBy("start").collect()
    assert [r.doc_id is not None and r.doc_id for r in rows] == sorted(i or 0 for i, _ in TEXTS)
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    assert all(r.ids[-1] == 0 and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    plain = Tokenizer.from_file(file)
    assert sorted(r.ids for r in rows) == sorted([*plain.encode(t or "", add_special_tokens=False).ids, 0] for _, t in TEXTS)


def test_token_files_of_an_empty_table(spark, docs):
    path = new_output_dir(spark, "token-test")
    write_token_files(docs.limit(0), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert read_token_files(spark, path).count() == 0


def test_looking_up_a_document_skips_most_rows(spark):
    path = new_output_dir(spark, "token-test")
    many = spark.range(45_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    write_token_files(many, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # A plan that does not change while it runs keeps the counts of its scans.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = read_token_files(spark, path).filter("doc_id = 30123")
        rows = found.collect()
        leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(rows) == 1 and rows[0].start == 30_123 * rows[0].n_tokens
    scans = [x for x in map(leaves.apply, range(leaves.size())) if x.nodeName().startswith("Scan orc")]
    assert len(scans) == 1 and 0 < scans[0].metrics().apply("numOutputRows").value() <= 10_000


def test_near_copies_share_a_class(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == len(TEXTS)
    classes = {r.doc_id: r.class_id for r in found if r.doc_id not in (None, 10)}
    assert classes[1] == classes[2] and classes[7] == classes[8] == 7 and classes[4] == classes[5] and classes[9] == 9
    assert sum(r.kept for r in found) == len({r.class_id if r.class_id != 10 else r.digest for r in found})


def edited(text: list[str], draw: np.random.Generator, changes: int) -> list[str]:
    out = list(text)
    for k in draw.choice(len(out), changes, replace=False):
        out[k] = f"edit{draw.integers(1 << 40)}"
    return out


def classes_by_all_pairs(texts: list[str]) -> list[int]:
    """The first text of each text's class, from comparing every pair that shares a band."""
    keys, runs, group = np.array(band_keys(texts, 5, 24, 7)), [weighted_runs(t, 5) for t in texts], np.arange(len(texts))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and (keys[a] == keys[b]).any() and similarity(runs[a], runs[b]) >= 0.8:
            group[group == max(group[a], group[b])] = min(group[a], group[b])
    return group.tolist()


@pytest.mark.parametrize("block_texts", [1000, 10])
def test_separately_edited_copies_join_their_original(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block_texts)
    draw = np.random.default_rng(1)
    original, other = ([f"{name}{k}" for k in range(200)] for name in ("word", "term"))
    family = [original] + [edited(original, draw, 4) for _ in range(300)]
    # Copies of copies, where no single text is close to all others.
    chain = [other]
    for _ in range(100):
        chain.append(edited(chain[draw.integers(max(0, len(chain) - 5), len(chain))], draw, 4))
    texts = [" ".join(t) for t in family + chain]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    classes = [r.class_id for r in sorted(found)]
    assert classes == classes_by_all_pairs(texts)
    assert classes[:301].count(0) > 290


def test_similarity_of_equal_weights_is_plain_jaccard():
    a, b = np.arange(0, 80, dtype=np.uint64), np.arange(20, 110, dtype=np.uint64)
    assert similarity((a, np.ones(80)), (b, np.ones(90))) == pytest.approx(60 / 110)


def test_equal_texts_match_grouping_by_text(docs):
    found = exact_copies(docs).collect()
    normal = [(i, " ".join(["", *(t or "").encode().decode().replace("\n", " ").replace("\t", " ").split(" "), ""])) for i, t in TEXTS]
    assert len(found) == len(normal) and sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    ones = {r.text_sha256: r for r in found}[hashlib.sha256(PROSE.encode()).hexdigest()]
    assert (ones.keep_id, ones.group_size) == (1, 4)


def test_packed_pieces_cover_every_document_once(spark, docs):
    rng, packer, given, windows = np.random.default_rng(3), WindowPacker(64), {}, []
    for k in range(500):
        given[k] = rng.integers(0, 9, rng.integers(1, 200)).astype("<u4").tobytes()
        windows += packer.add(k, given[k])
    windows += packer.finish()
    fills = [sum(len(p[2]) for p in w) // 4 for w in windows]
    assert max(fills) == 64 and sum(f < 64 for f in fills) <= 1
    pieces = sorted((p[:3] for w in windows for p in w))
    assert {k: b"".join(p[2] for p in own) for k, own in itertools.groupby(pieces, key=lambda p: p[0])} == given
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size=128)
    assert packed.filter("start + length = doc_tokens").count() == len(TEXTS)


def test_stages_take_odd_and_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1, 0), (7, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for name, stage in STAGES:
            path = new_output_dir(spark, "stage-test")
            columns = table.columns
            stage(spark, table, str(tmp_path)).write.parquet(path)
            table = spark.read.parquet(path)
            assert name == "packing" or table.columns == columns
