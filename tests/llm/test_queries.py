"""Every column of the corpus queries against plain versions, and the pipeline's stages on odd rows."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from casework.llm import queries
from casework.llm.byte_bpe import SPLIT, read_ranks
from casework.llm.exact_dedup import without_exact_duplicates
from casework.llm.near_dedup import without_near_duplicates
from casework.llm.secret_scan import without_secrets
from casework.llm.toxicity import BUCKET_BITS, ToxicityModel, without_toxic

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_id(frame, key="doc_id"):
    rows = {r[key]: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows


def test_exact_copies(spark, small, texts):
    same = {}
    for name, text in texts.items():
        same.setdefault(text, []).append(name)
    got = by_id(queries.exact_copies(spark, small))
    assert {name: (r.keep_id, r.group_size, r.kept, r.text_sha256) for name, r in got.items()} == {
        name: (max(same[text]), len(same[text]), name == max(same[text]), digest(text)) for name, text in texts.items()}


def test_secrets(spark, small, texts):
    kinds = {"assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    got = by_id(queries.secrets(spark, small))
    for name, text in texts.items():
        found = {kind: [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= least] for kind, (pattern, group, least) in kinds.items()}
        listed = sorted((start, place, f"{kind}:{start}:{end}") for place, kind in enumerate(kinds) for start, end in found[kind])
        row = got[name]
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (*map(len, found.values()), digest(",".join(span for *_, span in listed)))
        assert {span for *_, span in listed} <= set(row.spans.split(","))


def test_byte_tokens(spark, small, texts):
    other = tiktoken.Encoding("other", pat_str=SPLIT, mergeable_ranks=read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"), special_tokens={})
    for name, row in by_id(queries.byte_tokens(spark, small)).items():
        ids = other.encode_ordinary(texts[name])
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(texts[name]))


def test_archived_pages(spark, small):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    last = {payload: name for name, payload in sorted(payloads.items())}
    got = by_id(queries.archived_pages(spark, small), "page_id")
    assert {name: tuple(r) for name, r in got.items()} == {
        name: (name, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == name else "revisit", None if last[p] == name else last[p])
        for name, p in payloads.items()}


def test_quality(spark, small, texts):
    for name, row in by_id(queries.quality(spark, small)).items():
        text = texts[name]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[at:at + 3]) for at in range(len(words) - 2))
        repeats = {at + n for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeats) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_urls(spark, small):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    got = by_id(queries.urls(spark, small), "page_id")
    for page in spark.read.parquet(f"{small}/pages.parquet").collect():
        rest = (page.url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fitting = [rule for rule in rules if f".{host}".endswith(f".{rule.partition('/')[0]}") and path.startswith(rule[rule.index("/"):])]
        rule, row = max(fitting, key=len, default=None), got[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ((rules[rule],) if rule else ("allow", "block"))


def test_packed_sequences(spark, small, texts):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    pieces = queries.packed_sequences(spark, small).collect()
    for name, text in texts.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 2], 0
        for row in sorted((r for r in pieces if r.doc_id == name), key=lambda r: r.start):
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids[at:at + row.length], "<u4").tobytes()))
            at += row.length
        assert at == len(ids)


def test_toxicity(spark, small, texts):
    got = by_id(queries.toxicity(spark, small))
    assert got.keys() == texts.keys()
    for name, row in got.items():
        assert row.held_out == (zlib.crc32(str(name).encode()) % 5 == 0) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_pipeline_stages_on_odd_rows(spark, scratch):
    """NULL, empty, repeated and very long texts pass every stage; the texts and the credential are made up for the test."""
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), 6))
    common = [word() for _ in range(500)]
    prose = lambda size: " ".join(rng.choice(common, size))
    plain, long = prose(90), prose(60_000)
    rows = [(n, f"{prose(60)}{' grumblefoe' * (n % 2)}") for n in range(60)]
    rows += [(100, None), (101, ""), (102, plain), (103, plain), (103, plain), (104, f"{plain} {word()}"), (105, long), (106, f"{prose(60)} token=abcdefgh1234")]
    docs = spark.createDataFrame([(name, text, "en", "x", len(text or "")) for name, text in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(n, 1, n % 2) for n in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch), name.replace(" ", "-"))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "secrets":
            masked = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    clean = set(range(0, 60, 2))
    assert kept[0] == clean | set(range(100, 107))
    assert kept[1] == clean | {101, 103, 104, 105, 106}
    assert kept[2] == kept[1] - {104} == kept[3] == kept[4]
    assert "abcdefgh1234" not in masked[106][0] and masked[106][1] == len(masked[106][0]) and masked[105] == (long, len(long))


def test_filters_keep_columns_of_any_name(spark):
    text = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame([(1, text, "x", "y"), (2, f"{text} z", "x", "y"), (2, "another text", "x", "y"), (None, text, None, None)],
                                 "doc_id bigint, text string, `a.b` string, digest string")
    harmless = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -9.0)
    for keep, expected in ((without_exact_duplicates, {1, 2}), (without_near_duplicates, {1, 2, None}), (without_secrets, {1, 2, None}),
                           (lambda rows: without_toxic(rows, harmless), {1, 2, None})):
        left = keep(docs)
        assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == expected
        assert "another text" in {r.text for r in left.collect()}
