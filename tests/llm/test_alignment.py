"""Token groups and links of two vocabularies, against a plain comparison of all token ends."""

import random
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import alignment

TEXTS = [
    "A plain sentence, with numbers 12345 and more words.",
    "A plain sentence, with other words.",
    "Ünïcödé 😀 text\n\n  with   blanks\tand 漢字かな",
    "<|endoftext|> and </s> and <s> are plain text",
    "a ▁ character that a tokenizer writes for blanks",
    "x" * 3_000,
    "antidisestablishmentarianism " * 400,
    "",
    None,
    " ",
    "\0 control \x1f characters",
    "A plain sentence, with other words.",
]


def plain_groups(a: list[int], b: list[int], ends_a: np.ndarray, ends_b: np.ndarray):
    """Groups and links from sorted sets of all ends."""
    common, every = np.intersect1d(ends_a, ends_b), np.union1d(ends_a, ends_b)
    cut = lambda ids, ends: [x.tolist() for x in np.split(np.array(ids), np.searchsorted(ends, common)[:-1] + 1)]
    text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in zip(cut(a, ends_a), cut(b, ends_b)))
    return len(common), text, [(a[i], b[j]) for i, j in zip(np.searchsorted(ends_a, every), np.searchsorted(ends_b, every))]


@pytest.mark.parametrize("seed", range(40))
def test_groups_of_random_cuts(seed):
    draw = random.Random(seed)
    shared = {draw.randrange(1, 400) for _ in range(draw.choice([0, 5, 200]))}
    ends = [np.array(sorted(shared | {draw.randrange(1, 400) for _ in range(draw.choice([0, 3, 90]))} | {400})) for _ in range(2)]
    ids = [[draw.randrange(30_000) for _ in x] for x in ends]
    n, text, links = alignment.aligned(*map(np.array, ids), *ends)
    wanted = plain_groups(*ids, *ends)
    assert (n, text) == wanted[:2]
    assert sorted(links.tolist()) == sorted(a << 32 | b for a, b in wanted[2])


def test_texts_of_two_vocabularies(spark):
    df = spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, id string, pairs string").repartition(3)
    found = alignment.aligned_tokens(df)
    agreed = {r.doc_id: r for r in alignment.with_agreement(found).collect()}
    joined = {r.doc_id: r for r in alignment.with_agreement(found, broadcast_pairs=0).collect()}
    assert agreed == joined and len(agreed) == len(TEXTS)
    (encode_a, pieces_a), (encode_b, pieces_b) = alignment.default_encoders()
    links, counts = {}, Counter()
    for k, text in enumerate(TEXTS):
        a, b = encode_a([text or ""])[0], encode_b([text or ""])[0]
        ends = [np.cumsum([len(p[x]) for x in ids]) for p, ids in ((pieces_a, a), (pieces_b, b))]
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(p[x] for x in ids) != whole for p, ids in ((pieces_a, a), (pieces_b, b))):
            assert (agreed[k].n_a, agreed[k].n_links, agreed[k].groups, agreed[k].count_sum) == (0, 0, "", 0)
            continue
        n, groups, links[k] = plain_groups(a, b, *ends)
        counts.update(set(links[k]))
        assert (agreed[k].n_a, agreed[k].n_b, agreed[k].n_groups, agreed[k].groups) == (len(a), len(b), n, groups)
    assert len(links) >= 8 and 4 not in links
    for k, pairs in links.items():
        assert agreed[k].count_sum == sum(counts[x] for x in pairs)
        assert agreed[k].n_best == sum(counts[x] == max(n for y, n in counts.items() if y[0] == x[0]) for x in pairs)


def test_byte_level_ids_equal_those_of_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(5)
    signs = [*"abcdefgh  \n\t'.,-0123", "é", "漢", "😀", " ", " ", "’s", "'ll", "́", "ß", "<|endoftext|>", "٣", "\x85"]
    texts = [*(t or "" for t in TEXTS), *("".join(draw.choices(signs, k=60)) for _ in range(500))]
    encode, _ = alignment.byte_level_encoder(path)
    assert encode(texts) == [tokenizer.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_agreement(alignment.aligned_tokens(none)).collect() == []
