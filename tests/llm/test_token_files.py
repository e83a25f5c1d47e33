import math
import mmap
import os
import pickle
import random
import struct
import zlib
from bisect import bisect_right
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mediatally.llm import queries, tokenizing
from mediatally.llm.elias_fano import EliasFano
from mediatally.llm.token_files import (
    Shard,
    describe_token_files,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import (
    assert_same_rows,
    with_failing_task,
    get_executed_plan,
    fetch_sql_rows,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=50)
    | st.lists(st.integers(0, 3))
)
def test_elias_fano_round_trips_sorted_integers(values):
    values.sort()
    sequence = EliasFano.view(
        b"odd" + bytes(EliasFano.encode(np.array(values, np.uint64))), 3
    )
    assert list(sequence) == values and sequence.nbytes == len(bytes(sequence))


@pytest.mark.parametrize("mean", [1, 7, 1_000])
def test_elias_fano_uses_near_optimal_space_and_supports_random_access(mean):
    rng = np.random.default_rng(mean)
    lengths = rng.geometric(1 / mean, 50_000)
    lengths[777] = lengths.sum()
    offsets = lengths.cumsum()
    indices = rng.permutation(50_000)
    sequence = EliasFano.view(bytes(EliasFano.encode(offsets)))
    assert (sequence.select(indices) == offsets[indices]).all()
    assert 8 * sequence.nbytes / 50_000 < math.log2(offsets[-1] / 50_000) + 2.25
    assert bisect_right(sequence, offsets[777] - 1) == 777
    with pytest.raises(ValueError, match="ascend"):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_tokenizer_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 200_000)
    whitespace = "   \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u3000\ufeff"
    fragments = [
        *whitespace,
        *"'éж語😀—\0\x7f",
        "'s",
        "ll",
        "The",
        "word",
        "12",
        "!?",
        "<|endoftext|>",
    ]
    rng, path = random.Random(0), tokenizer_file(name)
    tokenizer = tokenizing.BatchTokenizer(Path(path).read_text())
    for batch_size in [1, 2_000, 2_000, 2_000, 2_000]:
        texts = [
            None,
            *("".join(rng.choices(fragments, k=i % 25)) for i in range(batch_size)),
        ]
        token_ids, counts = tokenizer.encode(pa.array(texts))
        assert [
            ids.tolist() for ids in np.split(token_ids, counts.cumsum()[:-1])
        ] == reference_token_ids(texts, path)


def test_shared_tokenizer_is_cached_and_pickles_without_package_dependency(spark):
    shared_tokenizer = tokenizing.SharedTokenizer(
        spark, Path(tokenizer_file()).read_text()
    )
    assert b"mediatally" not in pickle.dumps(shared_tokenizer._state.value)
    assert shared_tokenizer.get() is shared_tokenizer.get()


def test_query_matches_reference_tokenizer(spark, tables):
    doc_ids, texts = zip(
        *fetch_sql_rows(tables, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    token_ids = [[*ids, 0] for ids in reference_token_ids(texts)]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(queries.document_tokens(spark, tables), expected)


@pytest.mark.parametrize(("end_id", "shard_tokens"), [(0, 300), (70_000, 10**9)])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, end_id, shard_tokens):
    rows = [
        (-(2**63), "!!"),
        (-1, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, " ".join(random_text(1, 60_000))),
    ]
    rows += [(i**3, " ".join(random_text(i, i % 40))) for i in range(2, 300)] + [
        (2**63 - 1, "last"),
        (None, "no id"),
    ]
    shuffled_rows = random.Random(1).sample(rows, len(rows))
    output_dir = str(tmp_path / "corpus [1]")
    docs_df = with_clashing_columns(
        documents(spark, shuffled_rows), "content", "start", "place"
    )
    shards_df = write_token_files(
        docs_df, output_dir, tokenizer_file(), end_id, shard_tokens
    )

    token_ids = [
        [*ids, end_id] for ids in reference_token_ids(text for _, text in rows)
    ]
    stored_df = read_token_files(spark, output_dir)
    assert_same_rows(
        stored_df,
        zip(
            [row[0] for row in rows],
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        ),
    )
    assert "Exchange" not in get_executed_plan(stored_df)
    expected_metadata = {
        "n_shards": shards_df.count(),
        "n_documents": len(rows),
        "n_tokens": sum(map(len, token_ids)),
        "end_id": end_id,
    }
    assert describe_token_files(spark, output_dir).items() >= expected_metadata.items()
    assert expected_metadata["n_shards"] > 50 or shard_tokens > 300

    mmap_token_ids = []
    for path in sorted(Path(output_dir).glob("*.tokens")):
        with path.open("rb") as file:
            shard = Shard.view(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        mmap_token_ids += [shard.document(i).tolist() for i in range(len(shard))]
        assert (
            shard.ids.itemsize == (4 if end_id else 2)
            and shard.bounds[len(shard) - 1] < shard_tokens
        )
    assert mmap_token_ids == token_ids


def test_shard_supports_full_int64_doc_id_range():
    shard = Shard.view(
        bytes(
            Shard.of(
                np.zeros(3, "<u2"), np.ones(3, int), np.array([-(2**63), 2**63 - 1])
            )
        )
    )
    assert shard.doc_ids(np.arange(3)).to_pylist() == [-(2**63), 2**63 - 1, None]
    # Synthetic invalid inputs: truncated shards and a file in another format.
    for content in (bytes(shard)[:-1], bytes(shard)[:30], b"x" * 100):
        with pytest.raises(ValueError, match="not a whole token shard"):
            Shard.view(content)


def test_rejects_reading_incomplete_output_and_overwriting_complete_output(
    spark, tmp_path
):
    docs_df = documents(spark, ["some text"] * 20)
    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="stopped midway"):
        write_token_files(with_failing_task(docs_df), output_dir, tokenizer_file())
    with pytest.raises(FileNotFoundError, match="no complete set"):
        read_token_files(spark, output_dir)
    first_shard = write_token_files(docs_df, output_dir, tokenizer_file()).first()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_file())
    (tmp_path / first_shard.saved_path).write_bytes(b"")
    with pytest.raises(FileNotFoundError, match="instead of"):
        read_token_files(spark, output_dir)


def test_empty_table(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_file()).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
