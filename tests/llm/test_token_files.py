"""Round-trip tests for Elias-Fano sequences, the token encoder and token files."""

import os
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from headwater.llm import token_encoder
from headwater.llm.elias_fano import EliasFano
from headwater.llm.queries import TOKENIZER_NAME
from headwater.llm.token_files import TokenFiles
from headwater.llm.token_shards import Shard
from tests.llm.corpora import (
    TextGenerator,
    documents,
    collect_doc_ids,
    make_numbered_documents,
    make_edge_case_rows,
)

TEXT_FRAGMENTS = [*" \n\t \u0085 　\x1c'.é漢😀1<", "  ", "'s", "the", "<|endoftext|>"]


def get_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return token_encoder.TokenEncoder(tokenizer_json, 7), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=20),
    st.integers(1, 70),
)
def test_elias_fano_slices_round_trip(values, repeats):
    values = sorted(values * repeats)
    data = EliasFano.of(np.array(values, np.uint64)).to_bytes()
    sequence, end_offset = EliasFano.from_bytes(b"x" + data + b"y", 1)
    assert end_offset == 1 + len(data)
    for start in range(0, len(values) + 1, 85):
        for stop in (start, min(start + 1, len(values)), len(values)):
            assert sequence.between(start, stop).tolist() == values[start:stop]


def test_elias_fano_has_near_optimal_size_and_rejects_unsorted_input():
    offsets = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < np.log2(1000) + 2.2
    )
    with pytest.raises(ValueError, match="sorted"):
        EliasFano.of(offsets[::-1])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    with patch.object(token_encoder, "_CACHE_BYTES", 2000):
        ids, lengths = encoder.encode(pa.array(texts))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [seq.tolist() for seq in np.split(ids, lengths.cumsum()[:-1])] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    generator = TextGenerator()
    rows = make_edge_case_rows() + [
        (1000 - 3 * i, generator.text(i)) for i in range(300)
    ]
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(rows), get_tokenizer_path(), end_id=0, shard_tokens=5000)
    result_rows = sorted(files.read().collect(), key=lambda row: row.start)

    assert files.shards().count() > 8
    assert [row.doc_id for row in result_rows] == collect_doc_ids(rows)
    assert [row.start for row in result_rows] == [
        0,
        *accumulate(row.n_tokens for row in result_rows[:-1]),
    ]
    decode = Tokenizer.from_file(get_tokenizer_path()).decode
    decoded = [
        (row.doc_id, decode(np.frombuffer(row.ids, "<u4").tolist()))
        for row in result_rows
    ]
    assert set(decoded) == {(row[0], (row[1] or "") + decode([0])) for row in rows}


def test_reads_shard_without_spark_and_ignores_unlisted_shards(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        make_numbered_documents(["a", "b c", "d"]), get_tokenizer_path(), end_id=70_000
    )
    (index_path,) = tmp_path.glob("shards/*.index")
    shard = Shard.open(LocalFileSystem(), str(index_path.with_suffix("")))
    ids, offsets = shard.read(1, 2)
    assert (ids.tolist(), offsets.tolist()) == ([65, 269, 70_000], [2, 5])

    index_path.with_name("left-by-a-lost-task.index").write_bytes(
        index_path.read_bytes()
    )
    assert files.read().count() == 3
    with pytest.raises(FileExistsError, match="exists"):
        files.write(make_numbered_documents(["e"]), get_tokenizer_path(), end_id=0)
    index_path.with_suffix(".ids").write_bytes(b"")
    with pytest.raises((ValueError, OSError)):
        shard.read(1, 2)


def test_skewed_doc_id_is_distributed_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr("7 AS doc_id", "'a b' AS text")
    files = TokenFiles(spark, str(tmp_path))
    files.write(skewed_df, get_tokenizer_path(), end_id=0)
    assert max(shard.documents for shard in files.shards().collect()) <= 1500
    assert sorted(row.start for row in files.read().collect()) == list(
        range(0, 12_000, 3)
    )


def test_failed_write_can_be_retried(spark, tmp_path):
    # A deliberately malformed tokenizer file makes every task fail.
    (malformed_path := tmp_path / "broken.json").write_text("{")
    files = TokenFiles(spark, str(tmp_path / "tokens"))
    with pytest.raises(PythonException):
        files.write(make_numbered_documents(["a"]), str(malformed_path), end_id=0)
    assert not files.is_complete()
    files.write(make_numbered_documents(["a"]), get_tokenizer_path(), end_id=0)
    assert collect_doc_ids(files.read()) == [0]


def test_handles_empty_input(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents([]), get_tokenizer_path(), end_id=0)
    assert files.read().isEmpty()
