"""Encoders, record files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import io
import json
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from weatherlens.llm import tokens
from weatherlens.llm.bpe import Codec
from weatherlens.llm.checksums import crc32c
from weatherlens.llm.packing import Run, pack_documents, plan_slots, slot_table
from weatherlens.llm.token_records import frame, read_documents, read_frames, read_token_records, write_token_records
from weatherlens.llm.tokens import TextEncoder, load_tokenizer
from weatherlens.plans import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ALPHABET = "aàbcé E'ts\n \t!?#12²\x1c\x85\xa0 日語́Σ🙂<|>/w"


def _texts() -> list[str]:
    rng = random.Random(3)
    fixed = ["", " ", " a", "a  b", "a\n b", "it's I'LL", "ΑΣ ΟΔΟΣ", "x <|endoftext|>y <|startoftext|>", "İstanbul ẞ ﬁ", "x" * 3000, "\x00 \x01a"]
    return fixed + ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 40))) for _ in range(1500)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoders_equal_the_library(name):
    path = f"{TOKENIZERS}/{name}"
    library, encoder, codec = load_tokenizer(path), TextEncoder(path), Codec(path)
    for text in _texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids, text
        assert codec.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False), text


def test_other_special_tokens_are_found_and_unsupported_files_refused(tmp_path):
    described = json.loads(Path(f"{TOKENIZERS}/byte_bpe_50k.json").read_text(encoding="utf-8"))
    token, path = described["added_tokens"][0], tmp_path / "tokenizer.json"
    token["content"] = "[MASK]"
    path.write_text(json.dumps(described), encoding="utf-8")
    library, text = load_tokenizer(str(path)), "a[MASK]b [MASK] <|endoftext|> [mask]"
    assert np.frombuffer(TextEncoder(str(path)).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for setting in ("lstrip", "single_word", "normalized"):
        path.write_text(json.dumps(described | {"added_tokens": [token | {setting: True}]}), encoding="utf-8")
        with pytest.raises(ValueError, match="unsupported special tokens"):
            TextEncoder(str(path))
    path.write_text(json.dumps(described | {"pre_tokenizer": {"type": "Whitespace"}}), encoding="utf-8")
    with pytest.raises(ValueError, match="unsupported way"):
        TextEncoder(str(path))


def test_full_memories_keep_frequent_words_and_hold_each_once(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_ENTRIES", 5)
    worked_out = []
    memory = tokens.Memory(lambda key: worked_out.append(key) or key.encode())
    for i in range(100):
        assert memory["often"] == b"often" and memory[f"once {i}"] == f"once {i}".encode()
        assert len(memory) + len(memory.earlier) <= 10
    assert worked_out.count("often") == 1
    encoder = TextEncoder(f"{TOKENIZERS}/byte_bpe_50k.json")
    encoder.encode("a river runs")
    assert not encoder.pieces


def test_slots_come_without_python_workers(spark):
    slots = slot_table(spark, {7: [Run(0, 1, 0, 0), Run(1, 2, 5, 3)], 3: [Run(0, 4, 1, 7)]})
    assert {row["length"]: [tuple(run) for run in row["runs"]] for row in slots.collect()} == {7: [(0, 1, 0, 0), (1, 2, 5, 3)], 3: [(0, 4, 1, 7)]}
    assert "PythonRDD" not in slots._jdf.queryExecution().toRdd().toDebugString()


def test_checksum_and_damaged_records():
    assert crc32c(b"123456789") == 0xE3069283  # the published check value
    assert crc32c(bytes(32)) == 0x8A9136AA and crc32c(b"") == 0
    whole = frame(b"one record of some bytes") + frame(b"x" * 5000)
    assert list(read_frames(io.BytesIO(whole))) == [b"one record of some bytes", b"x" * 5000]
    for at in (3, 9, 20, len(whole) - 1):
        damaged = bytearray(whole)
        damaged[at] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            list(read_frames(io.BytesIO(bytes(damaged))))
    with pytest.raises(ValueError, match="damaged"):
        list(read_frames(io.BytesIO(whole[:-1])))


def test_records_round_trip_in_order_and_one_by_one(spark):
    texts = {i: text for i, text in enumerate(["b a", None, "", "the cat " * 500, "z"])}
    docs, folder = spark.createDataFrame([(i, t) for i, t in reversed(texts.items())], "doc_id long, text string"), scratch_path(spark, "test-records")
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    write_token_records(docs, folder, path, file_bytes=100)  # several files
    library = load_tokenizer(path)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    start = 0
    for row in read_token_records(spark, folder).orderBy("doc_id").collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == want[row["doc_id"]] and row["start"] == start
        start += row["n_tokens"]
    index = spark.read.parquet(f"{folder}/index").orderBy("n_tokens").collect()
    for row, (doc_id, ids) in zip(index, read_documents(folder, [(r["file"], r["position"], r["size"]) for r in index]), strict=True):
        assert doc_id == row["doc_id"] and ids.tolist() == want[doc_id]


def test_plan_fills_sequences_without_gaps():
    rng = np.random.default_rng(0)
    for _ in range(100):
        capacity = int(rng.integers(1, 40))
        counts = {int(n): int(rng.integers(1, 200)) for n in rng.integers(1, capacity + 1, rng.integers(0, 12))}
        slots, sequences = plan_slots(counts, capacity), defaultdict(list)
        for length, n in counts.items():
            for rank in range(n):
                run = [r for r in slots[length] if r.first_rank <= rank][-1]
                nth = rank - run.first_rank
                sequences[run.sequence + nth // run.each].append((run.offset + nth % run.each * length, length))
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_pieces_rebuild_the_documents(spark):
    texts = {i: " ".join(["word", "other", "thing"][: i % 3 + 1] * i) for i in range(60)}
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    rows = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, capacity=50).collect()
    library, whole, filled = load_tokenizer(path), defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(whole[row["doc_id"]])
        whole[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    assert whole == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert all(sum(n for _, n in pieces) <= 50 for pieces in filled.values())
    assert len(filled) <= -(-sum(map(len, whole.values())) // 50) * 1.05 + 1
