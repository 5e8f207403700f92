"""Tests that the EOS token scan finds documents regardless of block boundaries."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from gradeloom.llm import token_counts
from gradeloom.llm.token_counts import count_document_tokens
from tests.comparing import assert_rows

EOS_TOKEN_ID = 256

# File name -> (document lengths, number of trailing tokens after the last EOS token).
TOKEN_FILES = {
    "spanning.bin": ([3, 0, 0, 1000, 6, 7, 8, 3], 0),
    "same again.bin": ([3, 0, 0, 1000, 6, 7, 8, 3], 0),
    "cut%20off.bin": ([0, 7], 23),
    "no end.bin": ([], 16),
    "empty.bin": ([], 0),
}


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "by_range"),
    [("<u2", 8, True), (">i4", 10**6, True), ("<u2", 1, False)],
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, block_tokens, by_range
):
    if not by_range:
        monkeypatch.setattr(token_counts, "_arrow_can_open", lambda file: False)
    expected = []
    for name, (lengths, n_trailing) in TOKEN_FILES.items():
        ids = []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(ids), length, True))
            # A read misaligned by one byte would decode consecutive 16-bit ones as EOS tokens.
            ids += [1] * length + [EOS_TOKEN_ID]
        if n_trailing:
            expected.append((name, len(lengths), len(ids), n_trailing, False))
        np.array(ids + [1] * n_trailing, dtype).tofile(tmp_path / name)
    counts = count_document_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype=dtype, block_tokens=block_tokens
    )
    assert_rows(counts.withColumn("file", substring_index("file", "/", -1)), expected)


def test_empty_directory_returns_no_rows_and_truncated_file_raises(spark, tmp_path):
    assert_rows(count_document_tokens(spark, str(tmp_path), EOS_TOKEN_ID), [])
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="torn.bin"):
        count_document_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
