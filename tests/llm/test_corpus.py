"""Corpus operators against plain computations, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from driftwood.llm import bpe, chunks, decontaminate, lines, quality, simhash, spotsigs, token_files, toxicity, warc
from driftwood.llm.components import components
from tests.conftest import data_dir, spark

# The further columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, score double, key string, bits long, size string, rank int, run int, extra string"


def documents(session, rows):
    return session.createDataFrame([(doc_id, text, None, "k", 1, None, 2, 3, "e") for doc_id, text in rows], SCHEMA)


def prose(seed, words=60):
    """Made-up words that no other seed shares."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9))) for _ in range(words))


ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "x" * 3000), (6, prose(1, 5000)), (6, prose(1, 5000)),
    (7, "日本語" * 90), (8, "a  b \n c's 12!?<|endoftext|>"), (None, "no id"), (9, prose(2)), (10, prose(2)),
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizer_library(spark):
    import base64

    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(0)
    parts = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "'s", "1", "é", "日本", "!", "=", "​"]
    mixed = [(100 + i, "".join(draw.choices(parts, k=12))) for i in range(300)]
    docs = documents(spark, ODD + mixed)
    want = Counter((i, tuple(library.encode_ordinary(t or ""))) for i, t in ODD + mixed)
    encoded = bpe.encode(docs, path)
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded.collect()) == want
    assert Counter((r.doc_id, bytes(r.text).decode()) for r in bpe.decode(encoded, path).collect()) == Counter((i, t or "") for i, t in ODD + mixed)
    trip = bpe.round_trip(docs.where("doc_id = 8"), path).first()
    ids = library.encode_ordinary(ODD[8][1])
    assert (trip.n_tokens, trip.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
    assert trip.decoded_sha256 == hashlib.sha256(ODD[8][1].encode()).hexdigest()


def test_long_words_and_texts_are_encoded_and_decoded_whole():
    """Words far longer than a block, and more tokens than one query decodes, against the tokenizer's library."""
    import tiktoken

    draw, data = random.Random(4), Path(tokenizer("byte_bpe_50k.tiktoken")).read_bytes()
    codec = bpe.Codec(data)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    parts = ["the", "ing", "and", "tion", "er", "s", "é"]
    texts = ["".join(draw.choice(letters) for _ in range(n)) for letters in (parts, "ab", "日本語中") for n in (201, 1000, 9000)]
    texts += ["a" * 100_001, "=-" * 3000, " ".join(draw.choice(parts) for _ in range(600_000))]
    ids, starts = codec.encode(texts)
    for text, first, last in zip(texts, starts, starts[1:]):
        # The library itself needs long for one letter repeated very often.
        assert len(text) == 100_001 or ids[first:last].tolist() == library.encode_ordinary(text)
    assert codec.decode(ids, starts) == [text.encode() for text in texts]


def test_toxic_entries_in_long_texts_take_proportional_time():
    lexicon = toxicity.Lexicon({" bad ": 1.0, " dog ": 1.0}, {" hot dog "})
    text = "hot dog bad dog " * 100_000
    hits = lexicon.hits(toxicity.fold(text))
    assert len(hits) == 200_000 and [entry for _, entry in hits[:2]] == [" bad ", " dog "]


def test_archives_store_equal_payloads_once(spark):
    rows = [(5, "http://a/ü\r\n", "same"), (3, None, "same"), (4, "u", None), (2, "u", ""), (9, "u", "own"), (9, "u", "own"), (None, "u", "same"), (7, "u", "<p>" * 9000)]
    pages = spark.createDataFrame([(*row, "d") for row in rows], "page_id long, url string, html string, digest string")
    archives = warc.write(pages)
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read(archives).collect())
    assert got == Counter({(5, 4, "revisit", 3): 1, (3, 4, "response", None): 1, (4, 0, "revisit", 2): 1, (2, 0, "response", None): 1,
                           (9, 3, "response", None): 2, (None, 4, "revisit", 3): 1, (7, 27000, "response", None): 1})
    assert {r.payload_digest for r in warc.read(archives).collect() if r.page_id == 2} == {"3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"}
    uri = archives.first().archive.removeprefix("file:")
    data = open(uri, "rb").read()
    # Deliberately corrupted: the last record's frame is cut short.
    open(uri + ".cut", "wb").write(data[:-3])
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_archive(uri + ".cut"))
    record = warc.record(1, "u", b"body", None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="differs"):
        warc.parse(record.replace(b"body", b"bodY"))
    with pytest.raises(ValueError, match="length"):
        warc.parse(record + b"x")


def test_archives_of_other_tools_are_read(spark, tmp_path):
    # Made up after the standard: a description first, a compressed dictionary, headers in other letters.
    def record(kind, content_type, block, more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n{more}"
        return f"{head}content-type:{content_type}\r\ncontent-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>page</p>"
    records = [record("warcinfo", "application/warc-fields", b"software: made up\r\n"), record("request", "application/http", b"GET / HTTP/1.1\r\n\r\n"),
               record("response", "application/http; msgtype=response", page), record("resource", "text/plain", b"a\r\n\r\nb")]
    words = zstandard.ZstdCompressionDict(b"".join(records))
    packed = zstandard.ZstdCompressor().compress(words.as_bytes())
    path = tmp_path / "other.warc.zst"
    frames = b"".join(zstandard.ZstdCompressor(dict_data=words).compress(data) for data in records)
    path.write_bytes(warc.DICTIONARY_MAGIC.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed + frames)
    assert [found["payload"] for found in warc.read_archive(str(path))] == [b"software: made up\r\n", b"", b"<p>page</p>", b"a\r\n\r\nb"]
    row, = warc.read(spark.createDataFrame([(str(path),)], "archive string")).collect()
    assert tuple(row) == (None, 11, warc.digest(b"<p>page</p>"), "response", None, "<urn:uuid:response>")


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_return_what_the_tokenizer_encodes(spark, bits, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    marks = ["TARİHİ, İ. ή, ẖ H̱, É. é, x.com, a,b. 3a, don't, it's. end.### a_b, WE'RE.", "<|ENDOFTEXT|>", "<|EndOfText|>,", "A<|endoftext|>B.", "<|STARTOFTEXT|> <|startoftext|> End.", "x<|EndOfText|><|endoftext|>"]
    rows = ODD + [(20 + i, text) for i, text in enumerate(marks)]
    docs = documents(spark, rows)
    got = token_files.read(token_files.write(docs, tokenizer("word_bpe_49k.json"), bits=bits)).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.doc_id, row.start, zlib.crc32(bytes(row.ids))) == (doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_planes_hold_ids_of_any_block(tmp_path, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    draw = np.random.default_rng(0)
    lengths = [0, 1, 250, 99, 100, 7]
    ids = draw.integers(1 << 32, size=sum(lengths), dtype=np.uint32)
    for bits in (1, 8):
        writer = token_files.Writer(f"{tmp_path}/{bits}", bits)
        writer.add(pa.array(range(3), pa.int64()), ids[:251], np.array(lengths[:3]))
        writer.add(pa.array(range(3, 6), pa.int64()), ids[251:], np.array(lengths[3:]))
        writer.close()
        back = list(token_files.read_file(f"{tmp_path}/{bits}"))
        assert [len(found) for _, found in back] == lengths
        assert (np.concatenate([found for _, found in back]) == ids).all()


def test_toxicity_learns_words_and_harmless_phrases(spark):
    # Made-up texts: "zork" is the insult, harmless in "zork valley".
    rows = [(i, prose(i, 30) + (" zork you zork" if i % 3 == 0 else "")) for i in range(90)]
    rows += [(100 + i, prose(100 + i, 30) + " zork valley") for i in range(6)]
    labels = [(i, int(i % 3 == 0 and i < 90)) for i, _ in rows] + [(1, None), (None, 1), (5000, 1)]
    lexicon = toxicity.learn(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    tested = [(1, "you zork are a zork"), (2, "Z0RK, zоrk!"), (3, prose(999)), (4, "the zork valley"), (5, None), (6, ""), (6, "")]
    kept = toxicity.reject(documents(spark, tested), lexicon)
    assert sorted(row.doc_id for row in kept.collect()) == [3, 4, 5, 6, 6]
    assert kept.columns == documents(spark, tested).columns
    assert all(0 <= row.score <= 1 for row in toxicity.scored(documents(spark, ODD), lexicon).collect())


def test_rare_insults_and_all_harmless_phrases_are_learned_among_many_common_words(spark):
    # Made-up texts: "zork" is the insult; more than 20,000 word beginnings are commoner than it.
    common, following = prose(7, 8000), prose(8, 80).split()
    harmless = " ".join(f"zork {word}" for word in [*following, "zzvalley"])
    rows = [(i, f"{common} {'you zork you' if i < 40 else ''}") for i in range(60)]
    rows += [(60 + i, f"{common} {harmless if i < 3 else ''} end") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i, _ in rows], "doc_id long, toxic int")
    lexicon = toxicity.learn(documents(spark, rows), labels)
    assert " zork " in lexicon.weights
    assert {f" zork {word} " for word in [*following, "zzvalley"]} <= lexicon.exceptions


@pytest.mark.parametrize(("name", "learn"), [("quality", quality), ("toxic", toxicity)])
def test_classifiers_on_held_out_documents(spark, name, learn):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{table}.parquet") for table in ("documents", "labels"))
    model = learn.learn(docs, labels.where("doc_id % 5 <> 0"))
    rows = learn.scored(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    scores, truth = np.array([row.score for row in rows]), np.array([row[name] for row in rows])
    ahead = (scores[truth == 1][:, None] > scores[truth == 0]).mean() + (scores[truth == 1][:, None] == scores[truth == 0]).mean() / 2
    assert ahead > 0.95
    assert ((scores >= 0.3) == truth).mean() > 0.95


def test_shared_lines_against_counting(spark):
    # Made-up lines; "Footer" differs in case and spaces.
    rows = [(i, f"{prose(i, 6)}\n{' Footer ' if i % 2 else 'FOOTER'}\n\nfooter\nonly {i // 9}") for i in range(30)] + ODD
    keys = [{line.strip(" \t\n\r\v\f").lower() for line in (text or "").split("\n")} for _, text in rows]
    shared = {key for key, n in Counter(key for found in keys for key in found).items() if key and n >= 9}
    want = Counter()
    for doc_id, text in rows:
        split = (text or "").split("\n")
        kept = [line for line in split if line.strip(" \t\n\r\v\f").lower() not in shared]
        want[doc_id, "\n".join(kept), len(split), len(split) - len(kept)] += 1
    for broadcast in (1_000_000, 0):
        got = lines.drop_shared_lines(documents(spark, rows), least_documents=9, broadcast_keys=broadcast)
        assert Counter((r.doc_id, r._lines.text, r._lines.n_lines, r._lines.n_dropped) for r in got.collect()) == want
        first = lines.drop_shared_lines(documents(spark, rows), least_documents=9, keep_first=True, broadcast_keys=broadcast)
        assert [r.doc_id for r in first.collect() if "footer" in r._lines.text.lower()] == [0]


def test_near_duplicate_groups_against_all_pairs(spark):
    base = prose(3, 300).split()
    edits = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 12)]
    rows = ODD + [(1000 + i, text) for i, text in enumerate([" ".join(base), *edits])]
    got = simhash.groups(documents(spark, rows)).collect()
    prints = {row.doc_id: row.bits & (1 << 64) - 1 for row in got}
    root = {doc_id: doc_id for doc_id in prints if doc_id is not None}
    for _ in root:
        for a in root:
            for b in root:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {row.doc_id: row.component_id for row in got if row.doc_id is not None} == root
    kept = [row.doc_id for row in simhash.keep_one(documents(spark, rows)).collect()]
    assert Counter(kept) == Counter(doc_id for doc_id, _ in rows if doc_id is None or root[doc_id] == doc_id)


def test_close_pairs_finds_every_pair_of_up_to_three_bits(spark):
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(40)}
    for value in list(values):
        values.update(value ^ sum(1 << i for i in draw.sample(range(64), k)) for k in (1, 2, 3, 4))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(min(r), max(r)) for r in got} == want


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (5, 5)]
    got = {row.node: row.root for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100: 99}


def test_benchmark_items_are_found_with_changed_words(spark):
    items = [(i, prose(500 + i, 30)) for i in range(20)] + [(90, None), (91, ""), (92, "one two"), (93, prose(500, 30))]
    words = items[3][1].split()
    changed = " ".join([*words[:4], "new", *words[4:10], *words[12:20], "other", *words[21:]])
    rows = [(20, f"{prose(8)} {changed.upper()}. {prose(9)}"), (21, f"{items[5][1]}"), (22, " ".join(words[:12])), (23, f"{prose(7)} {items[0][1]}"), *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.matches(documents(spark, rows), benchmark, per_pass=7).collect()}
    assert got == {(20, 3, 4), (21, 5, 0), (23, 0, 0), (23, 93, 0)}
    kept = decontaminate.drop_contaminated(documents(spark, rows), benchmark, per_pass=7)
    assert Counter(row.doc_id for row in kept.collect()) == Counter([22, *(i for i, _ in ODD)])


@pytest.mark.parametrize("edit", ["replaced", "deleted", "inserted"])
@pytest.mark.parametrize("size", [15, 60, 300])
def test_items_of_any_length_reach_the_stated_recall(size, edit):
    items = [(i, prose(i, size)) for i in range(200)]
    draw, texts = random.Random(3), []
    for item_id, text in items:
        words = text.split()
        for place in sorted(draw.sample(range(size), size // 5), reverse=True):
            new = f"changed{item_id}x{place}"
            words[place : place + 1] = {"replaced": [new], "deleted": [], "inserted": [words[place], new]}[edit]
        texts.append(f"{prose(900)} {' '.join(words)} {prose(901)}")
    found = sum(owner == item_id for owner, item_id, *_ in decontaminate.Matcher(items).find(texts))
    # Four standard deviations below the stated recall.
    assert found / 200 >= decontaminate.RECALL - 4 * (decontaminate.RECALL * (1 - decontaminate.RECALL) / 200) ** 0.5


def test_short_items_are_found_exactly_if_asked_for():
    items = [(1, "Zebra"), (2, "blue moon"), (3, "on a wet day"), (4, ""), (5, None)]
    texts = ["a zebra on a wet day", "blue moons", "Blue moon", "", "on a dry day"]
    assert decontaminate.Matcher(items).find(texts) == []
    assert decontaminate.Matcher(items, least_words=0).find(texts) == [(0, 1, 1, 0), (0, 3, 2, 0), (2, 2, 0, 0)]


def test_hashing_recalls_items_with_a_fifth_of_their_words_changed():
    items = [(i, prose(i, 40)) for i in range(100)]
    matcher, draw, found = decontaminate.Matcher(items), random.Random(2), 0
    for item_id, text in items:
        words = text.split()
        for place in draw.sample(range(40), 8):
            words[place] = "changed"
        found += any(hit[1] == item_id for hit in matcher.find([f"{prose(900)} {' '.join(words)} {prose(901)}"]))
    assert found >= 90


def test_repeated_passages_survive_shifts(spark):
    passage = prose(42, 80)
    rows = [(1, f"{prose(11)} {passage} {prose(12)}"), (2, f"x{prose(13, 33)} {passage}"), (3, prose(14, 300)), *[(i + 10 if i else i, t) for i, t in ODD]]
    got = chunks.repeated_passages(documents(spark, rows)).collect()
    shared = [row for row in got if row.doc_id == 2]
    assert shared and {row.original_doc_id for row in shared} == {1}
    assert sum(row.words for row in shared) > 55
    # Some of the odd texts repeat themselves, without any space.
    assert {row.doc_id for row in got} <= {2, 15, 17, 20}
    text = rows[1][1].encode()
    assert all(text[row.start : row.start + row["size"]].decode() in passage for row in shared)


def test_repeated_passages_in_scripts_without_spaces(spark):
    draw = random.Random(5)
    text = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(3000))
    row, *more = chunks.repeated_passages(documents(spark, [(1, text), (2, text), (3, text[:60] + "x")])).where("doc_id = 2").collect()
    assert not more and (row.start, row["size"], row.original_doc_id, row.original_start) == (0, 9000, 1, 0)


def test_fingerprints_compare_with_the_next_document(spark):
    got = spotsigs.compare_with_edits(documents(spark, ODD)).collect()
    order = sorted(ODD, key=lambda r: r[1] or "")
    order = sorted(order, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    want = Counter()
    for (doc_id, text), (_, following) in zip(order, [*order[1:], order[0]]):
        change = spotsigs.edited(text or "", following or "")
        want[doc_id, len(text or ""), hashlib.sha256(change.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    prints = {row.doc_id: row.fingerprint for row in got}
    assert prints[9] == prints[10] and prints[1] == prints[2] == ""
    assert {row.near_next for row in got if row.doc_id == 10} == {1.0}


def test_next_documents_of_ids_too_large_for_doubles(spark):
    rows = [((1 << 60) + i, prose(i, 20)) for i in range(40)]
    got = {r.doc_id: r.edited_sha256 for r in spotsigs.compare_with_edits(documents(spark, rows)).collect()}
    for (doc_id, text), (_, following) in zip(rows, [rows[-1], *rows]):
        assert got[doc_id] == hashlib.sha256(spotsigs.edited(text, following).encode()).hexdigest()


def test_similar_documents_against_all_pairs(spark):
    rows = list(ODD)
    for i in range(12):
        words = " the ".join(prose(700 + i, 75 + 10 * i).split()).replace(" the ", " ", 20).split()
        rows += [(100 * i + 100 + n, " ".join(words[: len(words) - 3 * n] + ["changed"] * n)) for n in range(5)]
        rows.append((100 * i + 150, " ".join(words)))
    groups, pairs = spotsigs.similar(documents(spark, rows), 0.8)
    member = {row.doc_id: row.group for row in groups.collect()}
    found = {(row.a, row.b): row.likeness for row in pairs.collect()}
    prints = {member[doc_id]: spotsigs.signatures(text or "") for doc_id, text in rows if doc_id is not None}
    want = {(a, b): spotsigs.likeness(prints[a], prints[b]) for a in prints for b in prints if a < b}
    assert found == pytest.approx({pair: value for pair, value in want.items() if value >= 0.8})
    assert member[100] == member[150] == 100 and len(found) > 20


def test_likeness_is_the_jaccard_index_unless_lengths_rule_it_out():
    a, b = np.arange(10, dtype="<u4"), np.arange(5, 25, dtype="<u4")
    assert spotsigs.likeness(a, b) == 5 / 25
    assert spotsigs.likeness(a, b, at_least=0.6) == 0
    assert spotsigs.likeness(a[:0], a[:0]) == 1 and spotsigs.likeness(a, a[:0]) == 0


@pytest.mark.parametrize("rows", [[], ODD])
def test_pipeline_stages_take_odd_and_empty_tables(spark, rows, scratch):
    spark.createDataFrame([(4, 1), (9, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(2)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    assert {row.doc_id for row in docs.collect()} == ({1, 4, 5, 6, 7, 8, None} if rows else set())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).count() == docs.count()


def test_operators_take_empty_tables(spark):
    empty = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        simhash.groups(empty), chunks.repeated_passages(empty), lines.drop_shared_lines(empty), spotsigs.compare_with_edits(empty),
        decontaminate.matches(empty, spark.createDataFrame([], "item_id long, text string")),
        bpe.round_trip(empty, tokenizer("byte_bpe_50k.tiktoken")), quality.scored(empty, quality.learn(empty, labels)),
        toxicity.scored(empty, toxicity.learn(empty, labels)), token_files.read(token_files.write(empty, tokenizer("word_bpe_49k.json"))),
        warc.read(warc.write(spark.createDataFrame([], "page_id long, url string, html string"))),
    ]
    assert [result.count() for result in results] == [0] * len(results)
