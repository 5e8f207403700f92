"""Tests that token IDs round-trip through the wavelet matrix and that its queries match plain arrays."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from gradeloom.llm.token_shards import Shard, write_token_shards
from gradeloom.llm.tokenizing import default_tokenizer_file, broadcast_encoder
from gradeloom.llm.wavelet import WaveletMatrix
from tests.comparing import assert_rows
from tests.llm.corpora import create_df, generate_prose, with_clashing_columns
from tests.plan_reading import get_plan_text

_fragments = st.sampled_from(
    [*"aZ9é×中😀.,:!?'<| \n\t\r\x1c\x85\xa0 ́", "'s", "  ", "the", "<|endoftext|>"]
)


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, name, special_as_text):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = broadcast_encoder(spark, tokenizer_path, 0, special_as_text)()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = special_as_text

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(st.lists(_fragments, max_size=25).map("".join), min_size=1, max_size=4)
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        ids, lengths = encoder.encode([text.encode() for text in texts])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


@pytest.mark.parametrize(
    ("length", "id_bits"), [(1, 1), (511, 3), (512, 16), (5000, 4), (2049, 18)]
)
def test_access_rank_and_select_match_plain_array(length, id_bits):
    ids = np.random.default_rng(length).integers(0, 1 << id_bits, length, np.uint32)
    matrix = WaveletMatrix.of(ids, id_bits)
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {0, (1 << id_bits) - 1, *ids[:5].tolist()}:
        assert matrix.rank(token, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == np.flatnonzero(ids == token).tolist()
        )
    assert matrix.count(-1) == matrix.count(1 << id_bits) == 0


def test_shards_round_trip_token_ids_in_order_and_support_queries(
    spark, out_dir, many_partitions
):
    rng = random.Random(8)
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "Twice!"),
        (2, "Twice!"),
        (3, generate_prose(rng, 5000)),
    ]
    rows += [(n, generate_prose(rng, 3) + " é!") for n in range(10, 90)]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encoded = [
        np.array([*tokenizer.encode(text or "").ids, 0], "<u4") for _, text in rows
    ]
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    stream = np.concatenate(encoded).tolist()
    token_doc_ids = [row[0] for row, ids in zip(rows, encoded) for _ in ids]

    docs = with_clashing_columns(create_df(spark, rng.sample(rows, len(rows))))
    shards = write_token_shards(
        docs, out_dir, default_tokenizer_file(), end_id=0, shard_tokens=300
    )
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert_rows(shards.documents(), expected)
    assert_rows(
        shards.counts([0, 13, 99_999]),
        [(0, stream.count(0)), (13, stream.count(13)), (99_999, 0)],
    )
    assert_rows(
        shards.occurrences(13),
        [(pos, token_doc_ids[pos]) for pos, token in enumerate(stream) if token == 13],
    )
    valid_positions = {
        *offsets[:-1],
        *rng.sample(range(len(stream)), 50),
        len(stream) - 1,
    }
    positions_df = create_df(
        spark, list(zip([*valid_positions, 0, -1, None, len(stream)])), "position long"
    )
    assert_rows(
        shards.tokens_at(positions_df),
        [(pos, stream[pos], token_doc_ids[pos]) for pos in valid_positions],
    )

    shard_tables = [
        pq.read_table(path).to_struct_array()
        for path in Path(out_dir, "shards").glob("*.parquet")
    ]
    assert len(shard_tables) > 8 and {len(table) for table in shard_tables} == {1}
    assert sum(
        Shard(table[0]).matrix.count(13) for table in shard_tables
    ) == stream.count(13)


def test_reads_bit_planes_without_shuffle_when_index_exceeds_broadcast_threshold(
    spark, out_dir, configured
):
    shards = write_token_shards(
        create_df(spark, [(1, "One."), (2, "Two.")]),
        out_dir,
        default_tokenizer_file(),
        end_id=0,
    )
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for df in (shards.documents(), shards.occurrences(13)):
        assert "hashpartitioning" not in get_plan_text(df)


def test_empty_corpus_writes_empty_shards_and_existing_output_raises(spark, out_dir):
    assert_rows(
        write_token_shards(
            create_df(spark, []), out_dir, default_tokenizer_file(), end_id=0
        ).documents(),
        [],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(
            create_df(spark, []), out_dir, default_tokenizer_file(), end_id=0
        )
