"""Token files give back every document's ids, all or one at a time."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from ordersmith.llm.jobs import document_starts
from ordersmith.llm.token_files import Archive, read_archive, read_token_files, write_token_files

with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
    TOKENIZER = file.read()


def archive(docs) -> bytes:
    built = Archive()
    for doc, ids in docs.items():
        built.add(doc, np.array(ids, np.uint32))
    return built.finish()


def test_archive_round_trip_and_single_documents():
    docs = {5: [1, 2, 3], 9: [], 12: [4_000_000_000] * 1000}
    data = archive(docs)
    assert {doc: np.frombuffer(ids, "<u4").tolist() for doc, _, ids in read_archive(data)} == docs
    assert [(doc, start) for doc, start, _ in read_archive(data, {12})] == [(12, 3)]


def test_other_zstandard_readers_can_unpack_it():
    data = archive({1: [7, 8], 2: [9]})
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == np.array([7, 8, 9], "<u4").tobytes() + b"[1, 2]"


def test_damage_is_noticed():
    data = bytearray(archive({1: list(range(500))}))
    entry = len(data) - 9 - 2 * 12
    data[entry + 8] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(read_archive(bytes(data)))
    with pytest.raises(ValueError, match="seek table"):
        list(read_archive(b"no archive"))


@pytest.mark.parametrize("file_bytes", [60, 32_000_000])
def test_documents_in_files(spark, tmp_path, file_bytes):
    rows = [(i * 7 % 101, f"text number {i} " * (i % 9), "x") for i in range(101)]
    rows += [(1000, None, None), (1001, "", "y"), (1002, "very long " * 30_000, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    write_token_files(df, str(tmp_path / "ids"), TOKENIZER, end_id=2, file_bytes=file_bytes)
    found = read_token_files(spark, str(tmp_path / "ids"))
    starts = {r.doc_id: r for r in document_starts(found).collect()}
    tokenizer, at = Tokenizer.from_str(TOKENIZER), 0
    ids = {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in found.collect()}
    for doc, text, _ in sorted(rows):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert ids[doc] == expected
        assert (starts[doc].start, starts[doc].n_tokens) == (at, len(expected))
        at += len(expected)
    assert len(starts) == len(rows)
    assert [r.id for r in read_token_files(spark, str(tmp_path / "ids"), wanted=[42]).collect()] == [42]


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(df, str(tmp_path / "ids"), TOKENIZER, end_id=2)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
