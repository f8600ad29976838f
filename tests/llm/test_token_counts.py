"""Test the transducer's token counts against the Hugging Face tokenizers library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crmloom.llm import token_counts, transducer
from crmloom.llm.token_counts import count_tokens, count_tokens_per_text
from tests.llm.support import documents, make_edge_case_rows
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "R",
    "v",
    "e",
    "l",
    " ",
    "\n",
    "!",
    "7",
    "İ",
    "Σ",
    "e\u0301",
    "\x1c",
    "\x85",
    "\0",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|EndOfText|>",
    "\u0338",
    "</w>",
    "日本",
    "😀",
    "ing",
    "the",
]


@pytest.fixture(scope="module")
def file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(file):
    tokenizer = Tokenizer.from_file(str(file))
    return lambda content: len(
        tokenizer.encode(content or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def compiled(file):
    return transducer.Transducer(file.read_text())


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=90).map("".join),
        min_size=1,
    )
)
def test_token_counts_match_reference_tokenizer(compiled, expected, texts):
    assert count_tokens_per_text(compiled, texts).tolist() == list(map(expected, texts))


def test_counts_tokens_in_words_spanning_many_chunks(file, expected, monkeypatch):
    monkeypatch.setattr(transducer, "_SLOT_BITS", 8)
    small_transducer = transducer.Transducer(file.read_text())
    rng = random.Random(0)
    texts = ["a" * 5_001, "ha" * 999, "!" * 777, "=-" * 500, "😀" * 333, "'l" * 300]
    texts += [
        "".join(rng.choices(alphabet, k=3_000))
        for alphabet in ("ab", "etaoinshr", "日本語é", "'sl1")
    ]
    for _ in range(2):
        assert count_tokens_per_text(small_transducer, texts).tolist() == list(
            map(expected, texts)
        )


@pytest.mark.parametrize("stretch_chars", [1, 37, 500])
def test_splitting_input_mid_word_preserves_counts(
    file, expected, monkeypatch, stretch_chars
):
    monkeypatch.setattr(transducer, "_SLOT_BITS", 8)
    monkeypatch.setattr(token_counts, "STRETCH_CHARS", stretch_chars)
    small_transducer = transducer.Transducer(file.read_text())
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=700))
        for fragments in ("etaoinshr", "日本語é", TEXT_FRAGMENTS)
    ]
    texts += ["", "a" * 1_001, "", "the end"]
    assert count_tokens_per_text(small_transducer, texts).tolist() == list(
        map(expected, texts)
    )


def test_counts_tokens_for_every_row(spark, file, expected):
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), str(file)).drop(
        "text_hash"
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), expected(text))
        for doc_id, text in make_edge_case_rows()
    )


def test_rejects_unsupported_tokenizer(spark, file):
    with pytest.raises(ValueError, match="marked word ends"):
        count_tokens(documents(spark, []), str(file.with_name("byte_bpe_50k.json")))
