import hashlib
import itertools
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import asc, desc

from shoptrail.llm.queries import DEFAULT_TOKENIZER, token_files
from shoptrail.llm.token_store import MAGIC, read_token_store, write_token_store
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    text,
    to_row_multiset,
)
from tests.llm.test_bpe import reference_token_ids
from tests.support import data_dir


def test_query_round_trips_reference_token_ids_across_shards(spark, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted(read_table_rows("documents", "doc_id", "text"))
    expected = Counter()
    all_token_ids = []
    for doc_id, doc_text in rows:
        ids = [*reference_token_ids(DEFAULT_TOKENIZER, doc_text), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected[doc_id, len(all_token_ids), len(ids), checksum] += 1
        all_token_ids += ids
    assert (
        to_row_multiset(token_files(spark, data_dir("sf0.01"), str(tmp_path)))
        == expected
    )

    # The files are readable without this library, and the dictionary improves compression of short documents.
    dictionary = (tmp_path / "dictionary.zstd").read_bytes()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = MAGIC + hashlib.sha256(dictionary).digest()
    shards = {
        path.name: path.read_bytes() for path in sorted((tmp_path / "shards").iterdir())
    }
    assert len(shards) > 1 and all(
        shard.startswith(header) for shard in shards.values()
    )
    frames = b"".join(shard.removeprefix(header) for shard in shards.values())
    data = decompressor.stream_reader(frames, read_across_frames=True).read()
    assert np.frombuffer(data, "<u2").tolist() == all_token_ids
    short_docs = pq.read_table(
        tmp_path / "index", filters=[("n_tokens", "<", 200)]
    ).to_pylist()
    payloads = [
        decompressor.decompress(shards[doc["file"]][doc["offset"] :][: doc["size"]])
        for doc in short_docs
    ]
    assert sum(doc["size"] for doc in short_docs) < 0.9 * sum(
        len(zstandard.compress(payload)) for payload in payloads
    )


def test_dictionary_training_is_not_biased_by_input_order(spark, tmp_path):
    rows = [
        (i, text(generate_words(("source", i // 250), 60), generate_words(i, 2)))
        for i in range(1_000)
    ]
    dictionaries = set()
    for name, sort_order in {
        "rising": asc("doc_id"),
        "falling": desc("doc_id"),
    }.items():
        docs = documents(spark, rows).repartitionByRange(4, sort_order)
        store_dir = tmp_path / name
        write_token_store(
            docs, str(store_dir), DEFAULT_TOKENIZER, 2, sampled_documents=100
        )
        dictionaries.add((store_dir / "dictionary.zstd").read_bytes())
        sizes = pq.read_table(store_dir / "index").sort_by("doc_id")["size"].to_numpy()
        size_by_source = sizes.reshape(4, -1).sum(axis=1)
        assert size_by_source.max() < 1.5 * size_by_source.min()
    assert len(dictionaries) == 1


def test_edge_case_rows_are_written_in_order_and_support_point_lookups(spark, tmp_path):
    store_dir = str(tmp_path / "a store")
    write_token_store(
        documents(spark, make_edge_case_rows()),
        store_dir,
        DEFAULT_TOKENIZER,
        end_id=70_000,
    )
    result_rows = read_token_store(spark, store_dir).orderBy("start").collect()
    assert Counter((row.doc_id, *row.token_ids) for row in result_rows) == Counter(
        (doc_id, *reference_token_ids(DEFAULT_TOKENIZER, doc_text), 70_000)
        for doc_id, doc_text in make_edge_case_rows()
    )
    assert [row.doc_id for row in result_rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    end_offsets = itertools.accumulate(len(row.token_ids) for row in result_rows)
    assert [row.start for row in result_rows] == [0, *end_offsets][:-1]
    assert read_token_store(spark, store_dir, "doc_id = 9001").collect() == [
        result_rows[1]
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), DEFAULT_TOKENIZER, 2)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, [(1, "a")]), str(tmp_path), DEFAULT_TOKENIZER, 2
        )


def test_read_fails_on_dictionary_mismatch(spark, tmp_path):
    write_token_store(
        documents(spark, [(1, "some words")]), str(tmp_path), DEFAULT_TOKENIZER, 2
    )
    # Deliberately corrupt the dictionary.
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="not the one that its manifest names"):
        read_token_store(spark, str(tmp_path)).collect()
