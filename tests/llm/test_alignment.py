"""Token alignment against a plain walk over the byte offsets of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm import alignment


@settings(deadline=None)
@given(st.sets(st.integers(1, 60), min_size=1), st.sets(st.integers(1, 60), min_size=1), st.integers(1, 9))
def test_groups_end_at_common_offsets(a, b, piece):
    a, b = sorted(a | {61}), sorted(b | {61})
    common = sorted(set(a) & set(b))
    found = alignment.group_numbers(np.array(a), np.array(b), piece)
    assert [list(x) for x in found] == [[sum(c < end for c in common) for end in ends] for ends in (a, b)]


def plain(tools, texts):
    documents, holding = [], Counter()
    for text in texts:
        a, b = (x[0] for x in tools.tokens([text or ""]))
        groups, i, j = [], 0, 0
        while i < len(a):
            ga, gb = [a[i]], [b[j]]
            x, y = len(tools.a_bytes[a[i]]), len(tools.b_bytes[b[j]])
            while x != y:
                if x < y:
                    i += 1
                    ga.append(a[i])
                    x += len(tools.a_bytes[a[i]])
                else:
                    j += 1
                    gb.append(b[j])
                    y += len(tools.b_bytes[b[j]])
            groups.append((ga, gb))
            i, j = i + 1, j + 1
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        holding.update(set(links))
        documents.append((len(a), len(b), groups, links))
    highest = Counter()
    for (x, _), n in holding.items():
        highest[x] = max(highest[x], n)
    for n_a, n_b, groups, links in documents:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (n_a, n_b, len(groups), len(links), sum(holding[p] == highest[p[0]] for p in links), sum(holding[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_words_are_tokenized_once_with_the_tokens_of_the_whole_text():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_LEVEL), encoding="utf-8") as one, open(os.path.join(folder, alignment.PIECES), "rb") as two:
        tools = alignment.Tokenizers(one.read(), two.read())
    texts = [
        "the cat and the cat", "the  cat \n and\tthe cat ", " It's 12 345 cats, isn't it? naïve Straße", "a\u00a0 b \u0301c \u200bd", "Привет мир 日本 語 x² ½ y",
        "a <|endoftext|> b <s> </s>", "holds ▁ itself and ▁more", "éa e\u0301 ﬁ x", "x" * 50 + " " + "y" * 50,
    ]
    whole = zip((e.ids for e in tools.a.encode_batch([" " + t for t in texts], add_special_tokens=False)), tools.b.encode(texts), texts)
    same = lambda ids, names, text: b"".join(names[i] for i in ids) == b" " + text.encode()
    expected = [(a, b) if same(a, tools.a_bytes, t) and same(b, tools.b_bytes, t) else ([], []) for a, b, t in whole]
    assert [(a.tolist(), b.tolist()) for a, b in zip(*tools.tokens(texts))] == expected
    tools.known.clear()
    tools.tokens(["the cat and the cat", "and the cat"] * 3)
    assert set(tools.known) == {"the", "cat", "and"}


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_equals_plain_walk(spark, broadcast_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)]
    texts = [
        None, "", " ", "Tokenization of unbelievable words", "Straße  naïve\n\n\tcafé 12345", "日本語のテキスト 🙂🙃", "a <|endoftext|> b <s> </s> <0x41>",
        "holds ▁ itself", "the cat. " * 4000, "the cat", "the cat", "\x00\x01 odd \r\n", "ﬁ ligature ½",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row long").repartition(3)
    found = alignment.aligned_tokens(docs, *paths, broadcast_pairs=broadcast_pairs).orderBy("doc_id").collect()
    with open(paths[0], encoding="utf-8") as one, open(paths[1], "rb") as two:
        tools = alignment.Tokenizers(one.read(), two.read())
    assert [tuple(r)[1:] for r in found] == list(plain(tools, texts))
    assert found[7].n_a == 0 and found[6].n_a > 0
    assert alignment.aligned_tokens(docs.limit(0), *paths).count() == 0
