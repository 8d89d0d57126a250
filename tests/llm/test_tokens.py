"""Word-wise encoding gives exactly the ids of encoding each text whole."""

from __future__ import annotations

import os
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordersmith.llm import tokens
from ordersmith.llm.tokens import WordEncoder, encode_rows

with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
    TOKENIZER = file.read()
WHOLE = Tokenizer.from_str(TOKENIZER)
ENCODER = WordEncoder(TOKENIZER, most_words=50)

PIECES = [" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", " ", "\x1c", "a", "It's", "don't", "été", "12", "3.5",
          "...", "'s", "日本", "😀", "\x00", "<|endoftext|>", "word", ","]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=5))
def test_same_ids_as_the_tokenizer(texts):
    assert [x.tolist() for x in ENCODER.encode(texts)] == [WHOLE.encode(t, add_special_tokens=False).ids for t in texts]


def test_tokens_of_the_file_keep_their_own_id():
    end = WHOLE.token_to_id("<|endoftext|>")
    texts = ["see <|endoftext|> here", "<|endoftext|>", "a<|endoftext|>b\n<|endoftext|>\n", "x  <|endoftext|>  y <|endoftext|> "]
    found = [ids.tolist() for ids in ENCODER.encode(texts)]
    assert found == [WHOLE.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.count(end) for ids in found] == [1, 1, 2, 2]


def test_rows_in_groups_with_nulls_and_a_long_text():
    texts = ["one two", None, "", "long text " * 20_000, "one two"]
    found = list(encode_rows(TOKENIZER, list("abcde"), texts, end_id=7, most_chars=10))
    assert [key for key, _ in found] == list("abcde")
    assert [ids.tolist() for _, ids in found] == [
        [*WHOLE.encode(t or "", add_special_tokens=False).ids, 7] for t in texts
    ]
    assert list(encode_rows(TOKENIZER, [], [], end_id=7)) == []


def test_idle_encoder_is_freed(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.05)
    first = tokens.shared_encoder(TOKENIZER)
    assert tokens.shared_encoder(TOKENIZER) is first
    time.sleep(0.5)
    assert not tokens._ENCODERS
