"""Test the prefix table against naive BPE, and encoding/decoding against sentencepiece."""

import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from crmloom.llm import sentence_pieces
from crmloom.llm.prefix_table import PrefixTable
from crmloom.llm.queries import PIECE_MODEL_FILE
from crmloom.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from tests.llm.support import documents, make_edge_case_rows, text
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model_file():
    return str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_naive_bpe_for_random_scores(seed):
    def apply_bpe_merges(parts):
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate_pairs(parts)
            if a + b in scores
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def enumerate_pairs(parts):
        return enumerate(pairwise(parts))

    # Cover tied scores, longer tokens that outrank their parts, and unreachable tokens.
    rng = random.Random(seed)
    multi_char_tokens = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product("ab", repeat=size)
    ]
    scores = {
        token: rng.randrange(6)
        for token in ["a", "b", *rng.sample(multi_char_tokens, 35)]
    }
    segments = [
        "".join(rng.choices("ab?", [9, 9, 1], k=rng.randint(1, 40))) for _ in range(300)
    ]
    content = np.frombuffer("".join(segments).encode(), np.uint8)
    tokens, _ = PrefixTable(scores).tokens(content, np.cumsum([0, *map(len, segments)]))
    expected = [
        token for segment in segments for token in apply_bpe_merges(list(segment))
    ]
    assert np.array(["?", *scores])[tokens].tolist() == expected


def test_token_ids_and_round_trips_match_sentencepiece(spark, model_file, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    edge_cases = [*" ▁\n\r\t\0😀𒀀é\ufffd", "e\u0301", "  ", " " * 37]
    texts = [
        *edge_cases,
        "<s> </s><unk><0x41>",
        "=" * 99,
        " ".join(pieces),
        "".join(pieces),
    ]
    for _ in range(600):
        parts = rng.choices(pieces, k=rng.randrange(12)) + rng.choices(edge_cases, k=3)
        texts.append("".join(rng.sample(parts, len(parts))))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    model = load_piece_model(spark, model_file)
    result_df = decode_pieces(encode_pieces(documents(spark, rows), model), model)
    encoded = [(doc_id, library.encode(content or "")) for doc_id, content in rows]
    assert to_multiset(result_df.drop("text_hash")) == to_multiset(
        (doc_id, ids, library.decode(ids)) for doc_id, ids in encoded
    )


@pytest.mark.parametrize("stretch_bytes", [1, 50, 1_000])
def test_token_ids_are_independent_of_chunk_size(
    monkeypatch, model_file, library, stretch_bytes
):
    monkeypatch.setattr(sentence_pieces, "STRETCH_BYTES", stretch_bytes)
    long_word = "".join(random.Random(0).choices("at", k=9_000))
    texts = [
        "",
        text(0, 60),
        "",
        "é😀𒀀  x" * 9,
        long_word,
        f"{text(1, 9)}{' ' * 70}",
        "",
    ]
    codec = sentence_pieces._load_codec(Path(model_file).read_bytes())
    assert codec.encode(texts).to_pylist() == library.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(0)
    pieces = ["<unk>", "<s>", "</s>", "▁", "▁▁", "▁the", "x"]
    pieces += [
        f"<0x{byte:02X}>" for byte in [*" é€😀?".encode(), 0xED, 0xA0, 0xC0, 0xFF]
    ]
    id_lists = [
        library.piece_to_id(rng.choices(pieces, k=rng.randint(1, 7)))
        for _ in range(3_000)
    ]
    edge_cases = {None: [], (): [], (None, -1, len(library)): [library.unk_id()] * 3}
    rows = [(ids, library.decode(ids)) for ids in id_lists]
    rows += [
        (ids, library.decode(equivalent_ids) or "")
        for ids, equivalent_ids in edge_cases.items()
    ]
    input_df = spark.createDataFrame(rows, "`my.ids` array<long>, decoded string")
    result = decode_pieces(
        input_df, load_piece_model(spark, model_file), "my.ids"
    ).collect()
    assert [row.decoded_2 for row in result] == [row.decoded for row in result]


def test_batch_of_empty_texts_yields_no_token_ids(spark, model_file):
    model = load_piece_model(spark, model_file)
    result_df = decode_pieces(
        encode_pieces(documents(spark, [(1, None), (2, "")]), model), model
    )
    assert to_multiset(result_df.drop("text_hash")) == to_multiset(
        [(1, [], ""), (2, [], "")]
    )


def test_rejects_model_with_text_normalization(spark, model_file, tmp_path):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="it normalises text"):
        load_piece_model(spark, str(tmp_path / "other.model"))
