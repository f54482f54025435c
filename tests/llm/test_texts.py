"""Text operators against other libraries, plain rules and small made-up texts."""

import base64
import gzip
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from casework.llm.byte_bpe import SPLIT, ByteBPE, encode_documents, read_ranks
from casework.llm.licenses import scan_licenses
from casework.llm.packing import SEQUENCE, TASK_BYTES, hilbert_key, pack_documents, task_count
from casework.llm.quality import judge_quality
from casework.llm.secret_scan import masked, scan_secrets, secret_spans
from casework.llm.toxicity import learn_toxicity, score_toxicity, trained, without_toxic
from casework.llm.url_filter import Rule, judge_urls, window_ratios
from casework.llm.warc import framed, parsed, payload_digest, payload_of, read_archives, unframed, write_archives

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "It's a déjà vu,\n\n 12345 times!", "ab" * 3000, "İΣ ς é́ \U0001f600", "<|endoftext|>", "word " * 9000, "\t x\x00y"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")


def test_byte_tokens_match_tiktoken_and_decode_back(docs):
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("other", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in encode_documents(docs, ByteBPE(ranks)).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == other.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_packing_loses_no_token_and_pads_nothing(docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces, sequences = {}, {}
    for row in pack_documents(docs, path, end_id=2).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for id, text in enumerate(TEXTS):
        joined = [token for _, ids in sorted(pieces[id]) for token in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        total = sum(length for _, length in parts)
        assert total <= SEQUENCE and total & (total - 1) == 0
        assert [offset for offset, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:at]) for at in range(len(parts))]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[range(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512)) and np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1).max() == 1


def test_secrets(spark):
    # All credentials here are made up for the test.
    key, hexes = "AKIA" + "Q7" * 8, "0a1b" * 8
    assert [s[:3] for s in secret_spans(f"token = '{hexes}' é {key}")] == [(0, 41, "assign"), (9, 41, "hex"), (45, 65, "access")]
    assert secret_spans("token=abc secret: x") == [] == secret_spans(None)
    weak = "user=anna pwd=hunter2"
    assert [weak[s[0]:s[1]] for s in secret_spans(weak)] == ["hunter2"]
    assert secret_spans("pwd=hunter2") == [] == secret_spans("user=anna\n\n" + "pwd=hunter2")
    found = lambda text: [text[s[0]:s[1]] for s in secret_spans(text)]
    assert found('{"user": "anna", ' + '"n": 1, ' * 90 + '"pwd": "hunter2"}') == ["hunter2"] == found("host=db.example.com pwd=hunter2")
    assert found("host=db.example.com\n \npwd=hunter2") == [] == found("pwd=https://example.com")
    assert masked(weak, secret_spans(weak)) == "user=anna pwd=[secret]"
    assert scan_secrets(spark.createDataFrame([(1, None)], "doc_id bigint, text string")).first().spans == []


def test_quality_counts(spark):
    prose = " ".join(f"w{n * 7919 % 1009}x" for n in range(120))
    texts = [None, "a b c a b c\nx\nx\n \n#|", prose, "same words here " * 50]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_dup_lines, r.n_repeat_words, r.n_symbols) for r in rows] == [(0, 0, 0, 0), (9, 1, 6, 2), (120, 0, 0, 0), (150, 0, 150, 0)]
    assert [r.kept for r in rows] == [False, False, True, False] and rows[1].word_chars == 10


def test_compression_alone_rejects_encoded_and_repetitive_texts(spark):
    # All texts are made up for the test, the encoded and the padded ones too.
    rng = np.random.default_rng(3)
    common = ["".join(rng.choice(list("etaoinshrdlu"), n)) for n in rng.integers(2, 9, 400)]
    prose = [" ".join(rng.choice(common, 450)) for _ in range(80)]
    grouped = lambda text: " ".join(text[at:at + 8] for at in range(0, len(text), 8))
    encoded = [grouped(base64.b64encode(rng.bytes(size)).decode()) for size in (450, 2000, 6000)]
    padded = " ".join(f"{word}{'=-' * 12}" for word in rng.choice(common, 90))
    texts = prose + encoded + [grouped(rng.bytes(1100).hex()), padded]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows) and sum(r.kept for r in rows[:80]) >= 79
    assert [r.kept for r in rows[80:]] == [False] * 5
    few = judge_quality(spark.createDataFrame(list(enumerate([prose[0], *encoded])), "doc_id bigint, text string"))
    assert [r.kept for r in few.orderBy("doc_id").collect()] == [True, False, False, False]


def test_verdicts_do_not_turn_on_the_number_of_texts(spark):
    # The texts are made up for the test; one of them is padded with symbols.
    rng = np.random.default_rng(5)
    common = ["".join(rng.choice(list("etaoinshrdlu"), n)) for n in rng.integers(2, 9, 400)]
    padded = " ".join(f"{word}{'|#' * 3}" for word in rng.choice(common, 300))
    prose = [" ".join(rng.choice(common, size)) for size in rng.integers(60, 900, 220)]
    verdicts = []
    for count in (45, 49, 51, 60, 220):
        rows = judge_quality(spark.createDataFrame(list(enumerate([padded, *prose[:count]])), "doc_id bigint, text string")).collect()
        assert all(r.kept for r in rows if r.doc_id) and not any(r.base_failed for r in rows)
        verdicts.append(next(r.kept for r in rows if r.doc_id == 0))
    assert verdicts == [False] * 5


def test_toxic_words_and_their_misspellings_are_learned(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), 6))
    common = [word() for _ in range(300)]
    made_up = [" ".join([*rng.choice(common, 40), *(["grumblefoe"] if toxic else [])]) for toxic in [0, 1] * 100]
    model = trained(made_up, np.array([0, 1] * 100))
    scores = model.score([made_up[0], made_up[1], " ".join(common[:30]) + " grumblefoes", None], {})
    assert scores[0] < 0.5 < scores[1] and scores[2] > 0.5 and 0 <= scores[3] < 0.5
    docs = spark.createDataFrame([(1, made_up[0], 5), (2, made_up[1], 6), (3, None, 7)], "doc_id bigint, text string, score int")
    assert [r.doc_id for r in without_toxic(docs, model).orderBy("doc_id").collect()] == [1, 3]
    assert score_toxicity(docs, model).count() == 3
    assert trained(["a"], np.array([0])).score(["a"], {})[0] < 0.01


def test_long_labelled_texts_are_learned_from(spark):
    # The texts are made up for the test.
    rng = np.random.default_rng(9)
    common = ["".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(900)]
    texts = [" ".join([*rng.choice(common, 4000), *(["grumblefoe"] if toxic else []), *rng.choice(common, 900)]) for toxic in [0, 1] * 20]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(41)], "doc_id bigint, label int")
    model = learn_toxicity(docs, labels)
    assert min(map(len, texts)) > 20_000
    assert [score > 0.5 for score in model.score(["a grumblefoe", " ".join(common[:40])], {})] == [True, False]


def test_url_rules_and_learned_verdicts(spark):
    rules = [Rule("com", "/", "allow"), Rule("bad.com", "/x/", "block")]
    urls = ["http://A.com/p?q", "https://w.bad.com/x/1", "https://bad.com/y", None, "nothing", "http://com", "ftp://notbad.org/x#f"]
    urls += [f"http://news{n}.com/story/{n}" for n in range(60)] + [f"http://s{n}.bad.com/x/pills-{n}" for n in range(60)]
    urls += ["http://q.org/story/7", "http://s9.org/x/pills-77"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:7]] == [
        ("a.com", "/p", "com/"), ("w.bad.com", "/x/1", "bad.com/x/"), ("bad.com", "/y", "com/"), ("", "", None), ("", "", None),
        ("com", "", None), ("notbad.org", "/x", None)]
    assert rows[1].verdict == "block" and [r.verdict for r in rows[-2:]] == ["allow", "block"]


def test_url_ngrams_never_share_a_count(spark):
    counts = spark.range(400_000).selectExpr("lpad(conv(id, 10, 36), 5, '-') window", "1L uses", "id % 2 allow", "1 - id % 2 block")
    ratios = window_ratios(counts)
    wrong = ratios.join(counts, "window").filter("(ratio > 0) <> (block > 0)")
    assert ratios.count() == 400_000 and wrong.count() == 0


def test_archives_round_trip(spark, scratch):
    big = "é<p>" * 40_000
    pages = [(1, "http://a/ b", big), (2, None, "same"), (3, "http://c", "same"), (4, "u", None), (5, "u", ""), (6, "v", "WARC/1.1\r\n\r\n")]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/archives")
    rows = {r.page_id: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert len(rows) == 6 and bytes(rows[1].payload).decode() == big and bytes(rows[6].payload) == b"WARC/1.1\r\n\r\n"
    assert [(rows[n].record_type, rows[n].refers_to, rows[n].payload_bytes) for n in (2, 3, 4, 5)] == [
        ("revisit", 3, 4), ("response", None, 4), ("revisit", 5, 0), ("response", None, 0)]
    assert rows[2].payload_digest == rows[3].payload_digest and re.fullmatch("[A-Z2-7]{32}", rows[2].payload_digest)
    assert unframed(framed(big.encode())) == big.encode() and zlib.crc32(unframed(framed(b""))) == 0


def archived(kind, name, block, **fields):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"{key.replace('_', '-')}: {value}" for key, value in fields.items())]
    return "\r\n".join(["WARC/1.0", *lines, f"content-length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, scratch):
    # The archives are made up for the test, with one gzip member to a record as crawlers write them.
    http, ok = {"Content_Type": "application/http; msgtype=response"}, b"HTTP/1.1 200 OK\r\n"
    digest = lambda payload: {"WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
    chunked = ok + b"transfer-encoding: gzip, Chunked\r\nX: y\r\n\r\n"
    long = ok + b"\r\n" + b"z" * 500
    records = [
        archived("warcinfo", "urn:uuid:0", b"software: x\r\n", Content_Type="application/warc-fields"),
        archived("request", "urn:uuid:1", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request"),
        archived("response", "urn:uuid:2", ok + b"Content-Length: 5\r\n\r\nplain", WARC_Target_URI="http://a/", **http, **digest(b"plain")),
        archived("response", "urn:uuid:3", chunked + b"3;a=b\r\nabc\r\n2\r\nde\r\n0\r\n\r\n", **http),
        archived("response", "urn:uuid:4", chunked + b"stored unframed", **http, **digest(b"stored unframed")),
        archived("response", "urn:uuid:5", b"a 1.2.3.4", Content_Type="text/dns"),
        archived("revisit", "urn:uuid:6", b"", WARC_Refers_To="<urn:uuid:2>", **digest(b"plain")),
        archived("response", "urn:uuid:7", long[:300], WARC_Segment_Number=1, **http),
        archived("resource", "urn:uuid:9", b"no", WARC_Segment_Number=1),
        archived("continuation", "urn:uuid:10", b"ne", WARC_Segment_Number=2, WARC_Segment_Origin_ID="<urn:uuid:9>", WARC_Segment_Total_Length=4)]
    rest = archived("continuation", "urn:uuid:8", long[300:], WARC_Segment_Number=2, WARC_Segment_Origin_ID="<urn:uuid:7>",
                    WARC_Segment_Total_Length=len(long))
    os.makedirs(f"{scratch}/crawl/part")
    with open(f"{scratch}/crawl/one.warc.gz", "wb") as zipped, open(f"{scratch}/crawl/part/two.warc", "wb") as plain:
        zipped.write(b"".join(map(gzip.compress, records)))
        plain.write(rest)
    rows = {r.record_id[10:-1]: r for r in read_archives(spark, f"{scratch}/crawl").collect()}
    assert {name: r.payload and bytes(r.payload) for name, r in rows.items()} == {
        "2": b"plain", "3": b"abcde", "4": b"stored unframed", "6": None, "7": b"z" * 500}
    assert rows["2"].url == "http://a/" and rows["6"].refers_to_record == "<urn:uuid:2>" and rows["6"].payload_digest == rows["2"].payload_digest
    assert all(r.page_id is None and r.refers_to is None for r in rows.values())


def test_damaged_archives_are_refused():
    # The damage is made up for the test.
    whole = archived("response", "urn:uuid:1", b"HTTP/1.1 200 OK\r\n\r\nabc")
    assert len(list(parsed(whole + whole))) == 2 and not list(parsed(b""))
    for damaged in (whole[:-6], whole + b"x", whole.replace(b"content-length", b"length")):
        with pytest.raises(ValueError):
            list(parsed(damaged))
    for digest in ("sha1:" + "A" * 32, None):
        with pytest.raises(ValueError):
            payload_of(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked", b"no frame\r\n", digest)


def test_packing_tasks_grow_in_number_not_in_size(spark):
    sizes = lambda count: spark.range(count).selectExpr(f"bigint({TASK_BYTES}) size")
    assert [task_count(sizes(count)) for count in (0, 1, 40, 4000)] == [4, 4, 40, 4000]


def test_licences(spark):
    texts = ["Plain talk about rivers.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", None, "",
             "This library is covered by the GNU Lesser General Public License, version 2.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in scan_licenses(docs).collect()}
    assert found[0, 1] == ("mit", True) and found[1, 0] == ("apache", True) and found[4, 0] == ("lgpl", True)
    assert all(id not in (2, 3) for id, _ in found)


def test_licences_are_found_whatever_the_other_texts_say(spark):
    notices = ["Distributed under GNU GPL v3", "CC BY-SA 4.0", "Released under MIT.", "GPLv3"]
    texts = ["Der Fluss kommt mit dem Regen.\nMit und."] * 3 + notices * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.family for r in scan_licenses(docs).collect()}
    assert found == {3 + at: family for at, family in enumerate(["gpl", "cc-by-sa", "mit", "gpl"] * 2)}


def test_licence_texts_and_wrapped_names(spark):
    texts = ["A tool.\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
             "Rivers rise\nin spring.\nCovered by the GNU Lesser General\nPublic License", "Released under the MIT License\nLicensed under CC BY 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in scan_licenses(docs).collect()}
    assert found == {(0, 2): ("mit", True), (1, 0): ("bsd", True), (2, 2): ("lgpl", True), (3, 0): ("mit", True), (3, 1): ("cc-by", True)}


def test_licences_of_source_files_and_manifests(spark):
    expected = {
        "// SPDX-License-Identifier: MIT": ["mit"], "# SPDX-License-Identifier: GPL-2.0-or-later": ["gpl"], '  "license": "MIT",': ["mit"],
        'license = "Apache-2.0"': ["apache"], "Dual licensed under MIT and Apache 2.0": ["apache", "mit"], "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache", "mit"],
        '"license": "BSD-3-Clause"': ["bsd"], "license: LGPL-3.0-or-later": ["lgpl"], "License: MPL-2.0": ["mpl"],
        "Licensed under the vendor's own license.": ["unknown"], "You need a fishing license to fish in this lake.": [],
        "Bring your driving licence to the desk.": [], "Only a licensed electrician may open the box.": []}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")
    found = {}
    for row in scan_licenses(docs).collect():
        found.setdefault(list(expected)[row.doc_id], []).append(row.family)
    assert {text: sorted(families) for text, families in found.items()} == {text: families for text, families in expected.items() if families}
