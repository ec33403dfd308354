"""Round-trip tests for token stores and WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds
from tokenizers import Tokenizer

from playtally.llm.capture_index import build_capture_index, url_key
from playtally.llm.token_store import TokenStore
from playtally.llm.tokenizing import HuggingFaceEncoder
from playtally.llm.warc import read_archives, read_captures, write_archives
from playtally.llm.warc_format import decode_records, encode_record
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

PAGE_SCHEMA = "page_id long, url string, html string, second long"
FRAGMENTS = [*" \n\t\u00a0\u2029\x85aé語😀7!.,'@[", "  ", "The", "'s", "<|endoftext|>"]


def vocabulary_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, HuggingFaceEncoder]:
    tokenizer_json = vocabulary_file(name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), HuggingFaceEncoder(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_token_store_round_trip(spark, awkward, tmp_path):
    tokenizer, _ = tokenizers()
    store_dir = tmp_path / "token store"
    TokenStore.write(
        awkward, str(store_dir), vocabulary_file(), end_id=0, shard_text_bytes=20_000
    )
    store = TokenStore(spark, str(store_dir))
    rows = store.fetch(store.keys()).orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ]
    expected = [
        (
            doc.doc_id,
            (*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0),
        )
        for doc in EDGE_CASE_DOCS
    ]
    assert Counter(actual) == Counter(expected)
    assert actual == sorted(
        actual, key=lambda entry: (entry[0] is not None, entry[0] or 0)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )

    payload = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("shards/*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token for _, ids in actual for token in ids
    ]
    assert [tuple(store.files.get(row.doc_id, row.occurrence)) for row in rows] == [
        ids for _, ids in actual
    ]
    assert store.files.get(12, 3) is None and all(
        store.files.get(doc_id) is None for doc_id in range(5000, 5050)
    )
    lookup_keys_df = create_df(spark, "doc_id int", [(5,), (5,), (77,), (101,)])
    assert collect_multiset(store.fetch(lookup_keys_df), "doc_id") == {
        (5,): 1,
        (101,): 1,
    }


def test_shards_are_split_by_bytes_despite_size_skew_and_duplicates(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 2000 if doc_id < 60 else 2)
        for doc_id in range(1000)
    }
    docs_df = create_df(
        spark, "doc_id long, text string", [*texts.items(), *[(5, texts[5])] * 30]
    )
    TokenStore.write(
        docs_df, str(tmp_path), vocabulary_file(), end_id=0, shard_text_bytes=50_000
    )
    locations = (
        spark.read.parquet(f"{tmp_path}/documents").orderBy("shard", "offset").collect()
    )
    shards = [
        [len(texts[row.doc_id]) for row in shard_rows]
        for _, shard_rows in groupby(locations, lambda row: row.shard)
    ]
    assert (
        len(locations) == 1030
        and len(shards) > 15
        and all(sum(sizes[:-1]) < 50_000 for sizes in shards)
    )


def test_large_ids_are_stored_in_four_bytes(spark, awkward, tmp_path):
    store = TokenStore.write(
        awkward.filter("doc_id = 1"), str(tmp_path), vocabulary_file(), end_id=70_000
    )
    assert store.files.get(1).tolist() == [70_000]


def test_archives_round_trip_and_produce_sorted_capture_index(spark, tmp_path):
    hot_url_pages = [
        (100 + n, "https://www.hot.example/", f"<p>{n % 50}</p>", 7 * n % 31)
        for n in range(120)
    ]
    typical_pages = [
        (300 + n, f"http://{generate_text(n, 1)}.example/{n % 9}", generate_text(n), n)
        for n in range(80)
    ]
    # The last two pages deliberately mimic WARC headers and record delimiters.
    edge_case_pages = [
        (1, None, None, None),
        (2, "", "", 5),
        (None, "http://a.example/", "twice", 5),
        *[(3, "http://a.example/", "twice", 5)] * 2,
        (4, "http://long.example/", generate_text(4, 60_000, "bb"), 5),
        (
            5,
            "http://b.example/é x\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\n\x00😀",
            5,
        ),
        (6, "no url", "Content-Length: 3\r\n\r\n", 5),
    ]
    pages = hot_url_pages + typical_pages + edge_case_pages
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, pages)
    ).repartition(2)
    archives_df = write_archives(
        pages_df, str(tmp_path), timestamp_seconds("second"), archive_bytes=15_000
    )

    expected_entries = Counter()
    expected_payloads = Counter()
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        original_id = min(
            page[0]
            for page in pages
            if (page[2] or "") == (html or "") and page[0] is not None
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected_entries[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
        expected_payloads[page_id, payload if page_id == original_id else None] += 1
    assert (
        collect_multiset(read_archives(archives_df), "page_id", "payload")
        == expected_payloads
    )

    index = build_capture_index(archives_df, run_length=16).toArrow().to_pylist()
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert (
        Counter(tuple(entry[name] for name in record_columns) for entry in index)
        == expected_entries
    )
    for sort_columns in (
        ["url_key", "captured_at", "archive", "offset"],
        ["part", "line"],
    ):
        assert index == sorted(
            index, key=lambda entry: [entry[name] for name in sort_columns]
        )
    hot_url_entries = [entry for entry in index if entry["url_key"] == "example,hot)/"]
    assert [entry["capture_number"] for entry in hot_url_entries] == list(range(1, 121))
    assert len({entry["part"] for entry in hot_url_entries}) > 2
    assert all(
        next(read_captures(entry["archive"], entry["offset"]))["page_id"]
        == entry["page_id"]
        for entry in index
    )

    files = list(tmp_path.glob("*.warc.gz"))
    assert len(files) == archives_df.count() > 2
    assert all(
        gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        for path in files
    )


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(n, None, html, 0) for n, html in enumerate(["ab", "ab", "éb", "éb"])],
    )
    archives_df = write_archives(
        pages_df, str(tmp_path), datetime(2026, 1, 1, tzinfo=UTC), min_revisit_bytes=3
    )
    assert dict(
        read_archives(archives_df).select("page_id", "refers_to").collect()
    ) == {0: None, 1: None, 2: None, 3: 2}


def test_truncated_archive_raises():
    record = encode_record({"WARC-Type": "resource"}, b"block", 1)
    with pytest.raises(ValueError, match=f"offset {len(record)}"):
        list(decode_records(io.BytesIO(record + record[:-3])))


def test_url_key_canonicalizes_to_surt_form():
    assert url_key("https://me@www.Example.org:443/a?y&x#b") == "org,example)/a?x&y"
    assert url_key("http://blog.example.org:8080") == "org,example,blog:8080)/"


def test_empty_input_produces_empty_stores(spark, empty, tmp_path):
    store = TokenStore.write(
        empty, str(tmp_path / "tokens"), vocabulary_file(), end_id=0
    )
    assert store.fetch(store.keys()).collect() == [] and store.files.get(1) is None
    archives_df = write_archives(
        create_df(spark, PAGE_SCHEMA, []),
        str(tmp_path / "warc"),
        datetime(2026, 1, 1, tzinfo=UTC),
    )
    assert build_capture_index(archives_df).collect() == []
