"""Aligned tokens against comparing every pair of tokens."""

from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from chatguard.llm import token_alignment
from chatguard.llm.common import tokenizer_file

TEXTS = ["", None, " ", "It's  fine.\n\n  Été 2024, naïve 漢字 🎉​\x00", "<|endoftext|> <s> </s> <unk>", "not ▁ given back", "a b\x1fc\x85d\xa0e",
         "unbelievably straightforward tokenization", "unbelievably straightforward tokenization", "x" * 3_000, "\ttabs\r\n   and   blanks   "]


def token_spans(tokens):
    at = 0
    for number, content in tokens:
        yield number, at, (at := at + len(content))


def plain_alignment(texts):
    """Groups as written and links of each text."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(token_alignment.PIECE_MODEL))
    printable = [i for i in range(256) if chr(i).isprintable() and i not in (0x20, 0xad)]
    read = {chr(i): i for i in printable} | {chr(256 + n): i for n, i in enumerate(sorted(set(range(256)) - set(printable)))}
    for text in texts:
        whole = (" " + (text or "")).encode()
        found = a.encode(" " + (text or ""), add_special_tokens=False)
        left = [(i, bytes(map(read.get, token))) for i, token in zip(found.ids, found.tokens)]
        right = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        if not text or any(b"".join(content for _, content in side) != whole for side in (left, right)):
            yield "", [], 0, 0
            continue
        left, right = list(token_spans(left)), list(token_spans(right))
        cuts = sorted({end for _, _, end in left} & {end for _, _, end in right})
        groups = ["|".join(",".join(str(i) for i, _, end in side if start < end <= cut) for side in (left, right))
                  for start, cut in zip([0, *cuts], cuts)]
        yield ";".join(groups), [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e], len(left), len(right)


def test_alignment_equals_comparing_every_pair_of_tokens(spark, monkeypatch):
    want = list(plain_alignment(TEXTS))
    counts = Counter(pair for _, links, _, _ in want for pair in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    expected = sorted((n_a, n_b, len(groups.split(";")) if groups else 0, len(links), sum(counts[p] == best[p[1]] for p in links),
                       sum(counts[p] for p in links), groups) for groups, links, n_a, n_b in want)
    keys = [None if i == 3 else 2**62 + i // 2 for i in range(len(TEXTS))]
    rows = spark.createDataFrame([(k, t, "own") for k, t in zip(keys, TEXTS)], "doc_id bigint, text string, block string")
    for links_per_block in (token_alignment.LINKS_PER_BLOCK, 1):
        monkeypatch.setattr(token_alignment, "LINKS_PER_BLOCK", links_per_block)
        found = token_alignment.align_tokenizers(rows).collect()
        assert sorted(tuple(r)[1:] for r in found) == expected
        assert Counter(r.doc_id for r in found) == Counter(keys)
    pairs = token_alignment.token_translations(rows).collect()
    assert {(r.a_id, r.b_id): r.links for r in pairs} == counts and all(r.best == (r.links == best[r.b_id]) for r in pairs)
    assert token_alignment.align_tokenizers(rows.where("false")).collect() == []
