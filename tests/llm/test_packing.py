import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm import packing, queries, tokenizing
from orderlens.llm.packing import BestFitPacker, PackingSettings, Piece
from tests.llm.support import make_corpus, random_text, run_sql
from tests.support import collect_rows


def _token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _sequence_lengths(pieces: list) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def _place(packer: BestFitPacker, *lengths: int) -> list[list[int]]:
    documents = (Piece(0, 0, length, np.zeros(length)) for length in lengths)
    return [
        [len(piece.ids) for piece in pieces]
        for document in documents
        for pieces in packer.place(document)
    ]


def test_packer_uses_best_fit_or_evicts_fullest_sequence():
    packer = BestFitPacker(
        PackingSettings(max_tokens=10, open_sequences=2, max_padding=1)
    )
    assert _place(packer, 6, 7, 2) == []
    assert _place(packer, 5) == [[7, 2]]
    assert _place(packer, 20) == [[10], [10]]
    # Evicting the fullest sequence would need four padding tokens, so the piece is split to fill it.
    assert _place(packer, 7) == [[6, 4]]
    assert _place(packer, 2) == [[5, 3, 2]]


def test_open_sequences_are_bounded_and_drain_leaves_at_most_one_underfilled():
    rng = random.Random(1)
    packer = BestFitPacker(
        PackingSettings(max_tokens=100, open_sequences=5, max_padding=3)
    )
    lengths = [rng.randrange(1, 260) for _ in range(2000)]
    sequences = []
    for length in lengths:
        sequences += _place(packer, length)
        assert len(packer.windows) <= 5
    sequences += [[len(piece.ids) for piece in pieces] for pieces in packer.drain()]
    totals = sorted(map(sum, sequences))
    assert sum(totals) == sum(lengths) and totals[1] >= 97 and totals[-1] == 100


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(
    tokenizer_path, name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 150)
    path = str(Path(tokenizer_path).with_name(name))
    encoder = tokenizing.Encoder(tokenizing.read_tokenizer(path))
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *" \t\n\r\v\u00a0\u2028\x1c\u0301\0'.,!#ΣİeAÉÿß7\U0001f600",
        "'s",
        "word",
        "<|endoftext|>",
        "中文",
        "  ",
    ]
    assert encoder.works_by_word == (name == tokenizing.DEFAULT_TOKENIZER)
    rng = random.Random(2)
    for _ in range(60):
        texts = ["".join(rng.choices(fragments, k=size)) for size in range(25)]
        ids, offsets = encoder.encode(pa.array(["unused", *texts]).slice(1))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            _token_ids(tokenizer, text) for text in texts
        ]


def test_pieces_round_trip_to_documents_and_sequences(spark, tokenizer_path):
    rows = [(seed, random_text(seed, seed * 7 % 90)) for seed in range(200)]
    rows += [
        (-1, None),
        (-2, " "),
        (-3, random_text(1, 30_000)),
        (None, "no id"),
        rows[5],
        rows[5],
    ]
    settings = PackingSettings(
        max_tokens=256, open_sequences=4, max_padding=8, tokenizer=tokenizer_path
    )
    packed = packing.pack_documents(make_corpus(spark, rows, partitions=12), settings)
    pieces = packed.collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)

    documents = [(doc_id, [*_token_ids(tokenizer, text), 1]) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    )
    actual = Counter()
    ids_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        ids_by_sequence[piece.sequence_id] += ids
    assert actual == expected
    lengths = sorted(_sequence_lengths(pieces))
    assert lengths[2] >= 248 and lengths[-1] == 256

    padded = {
        sequence_id: ids + [0] * (0 if len(ids).bit_count() == 1 else 256 - len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert (
        dict(
            collect_rows(packing.assemble_sequences(packed, 256), "sequence_id", "ids")
        )
        == padded
    )


def test_handles_empty_corpus(spark, tokenizer_path):
    assert packing.pack_documents(make_corpus(spark, [])).count() == 0


def test_report_packs_all_tokens_on_sample_tables(spark, sample_tables, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = run_sql("SELECT doc_id, text FROM documents", sample_tables)
    ids_by_doc = {
        doc_id: np.array([*_token_ids(tokenizer, text), 1], "<u4")
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, sample_tables).orderBy("start").collect()
    token_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    lengths = _sequence_lengths(pieces)
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
