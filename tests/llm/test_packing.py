from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fleetmart.llm.packing import pack_documents, pack_group
from fleetmart.llm.tokens import WordTokenizer

ODD_TEXTS = ["İstanbul ΑΣ don't It's x\xa0y \x1c a\x85b ﬁ 12a3 ... a.b, ß. ＡＢ 日本語 <|endoftext|>x\n\t ",
             "", "  ", "'s 's. ŉ ẞ K Å", "é́ é Ǆ, und--so weiter!?"]


def test_word_by_word_ids_equal_whole_text_ids(word_tokenizer):
    whole = Tokenizer.from_file(word_tokenizer)
    words = WordTokenizer(word_tokenizer)
    for text in ODD_TEXTS:
        assert np.frombuffer(words.ids(text.encode()), "<u4").tolist() == \
            whole.encode(text, add_special_tokens=False).ids


def test_groups_keep_every_token_once_with_little_padding():
    rng = random.Random(1)
    for count in (1, 2, 3, 50, 2000):
        lengths = [rng.choice([rng.randint(1, 4096), 4096, 1, 700]) for _ in range(count)]
        parts = defaultdict(list)
        padding = 0
        for sequence in pack_group(lengths):
            size = sum(length for _, _, length in sequence)
            assert 0 < size <= 4096
            padding += 0 if size & (size - 1) == 0 else 4096 - size
            for piece, start, length in sequence:
                parts[piece].append((start, length))
        for piece, length in enumerate(lengths):
            at = 0
            for start, taken in sorted(parts[piece]):
                assert start == at and taken > 0
                at += taken
            assert at == length
        assert padding <= 0.01 * sum(lengths) + 16


def test_packed_pieces_rebuild_every_document(documents, word_tokenizer):
    texts = {1: "one two three " * 900, 2: None, 3: "", 4: "short", 5: "short", 6: "x" * 30_000, 7: ODD_TEXTS[0]}
    rows = [*texts.items(), (4, "short"), (None, "no id")]
    docs = documents([(i, t, "clash") for i, t in rows], ", ids string")
    packed = pack_documents(docs, word_tokenizer, sequence_length=64, group_pieces=40).collect()
    whole = Tokenizer.from_file(word_tokenizer)
    got = defaultdict(list)
    filled = defaultdict(list)
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        got[row.doc_id].append((row.start, ids))
        filled[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in [*texts.items(), (None, "no id")]:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        copies = 2 if doc_id == 4 else 1
        assert sorted(x for _, part in got[doc_id] for x in part) == sorted(ids * copies)
        if copies == 1:
            assert [x for _, part in sorted(got[doc_id]) for x in part] == ids
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_no_documents(documents, word_tokenizer):
    assert pack_documents(documents([]), word_tokenizer).collect() == []
