import os

import numpy as np

from preyweb.llm.encoders import TextEncoder, WordEncoder
from preyweb.llm.jobs import TOKENIZER_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


def test_word_encoder_matches_text_encoder_token_ids():
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    word_encoder = WordEncoder(tokenizer_path)
    text_encoder = TextEncoder(tokenizer_path)
    # Lowercasing İ adds a combining dot, so this alphabetic word gets several end-of-word markers.
    tricky_text = "İstanbul, it's 12. a.b ,, . Ünïcode. <|endoftext|> plain"
    for texts in (
        [generate_text(1, 9000)],
        [generate_text(2, 900), tricky_text],
        [t or "" for t in EDGE_CASE_TEXTS],
        [""],
    ):
        utf8_texts = [text.encode() for text in texts]
        assert all(
            map(
                np.array_equal,
                word_encoder.encode(utf8_texts),
                text_encoder.encode(utf8_texts),
            )
        )
