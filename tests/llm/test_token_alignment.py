"""Aligned tokens against a comparison of all tokens of a text. All texts are made up."""

import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import token_alignment

TEXTS = [None, "", " ", "\n", "one", "ONE two", "it's  fine", "don't'll\t\n x", "é中🎉\x00", "a▁b ▁▁c", "<|endoftext|>a<s>",
         "x" * 3000, "ab " * 800, "tail  ", "²ⅷ 12a!?", " " * 6000 + "a", "one", "zwölf größere Häuser", "one two three"]


def expected(texts, files):
    """Ids, groups and links of each text, by comparing every token with every other."""
    a_side, b_side = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    letters = {letter: i for i, letter in enumerate(token_alignment.byte_letters())}

    def spans(parts):
        at, out = 0, []
        for i, part in parts:
            out.append((i, at, at + len(part)))
            at += len(part)
        return out

    rows = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i)))
             for i in a_side.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i)
              else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
        if not text or {b"".join(x for _, x in side) for side in (a, b)} != {f" {text}".encode()}:
            a = b = []
        a, b = spans(a), spans(b)
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
                          for low, high in zip([0] + cuts, cuts))
        rows.append((len(a), len(b), len(cuts), groups,
                     [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]))
    return rows


def test_alignment_and_strength_against_all_pairs_of_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 500)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 1000)
    r = random.Random(4)
    texts = TEXTS + [" ".join(r.choice(["one", "two", "Haus", "naïve", "12", "x-y"]) for _ in range(30)) for _ in range(20)]
    files = token_alignment.default_tokenizers()
    want = expected(texts, files)
    held, best = {}, {}
    for *_, links in want:
        for pair in set(links):
            held[pair] = held.get(pair, 0) + 1
    for (a, _), count in held.items():
        best[a] = max(best.get(a, 0), count)
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, pairs string")
    got = token_alignment.with_strength(token_alignment.aligned(docs.repartition(3), *files)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for row in got:
        *counts, links = want[row.doc_id]
        assert [row.n_a, row.n_b, row.n_groups, row.groups] == counts, texts[row.doc_id]
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = token_alignment.aligned(docs, *token_alignment.default_tokenizers())
    assert token_alignment.with_strength(found).count() == 0
