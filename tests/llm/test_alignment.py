"""Token alignment against brute force over both tokenizers' own output."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from carespark.llm import alignment

TEXTS = [
    None, "", " ", "one", "Hello, world! It's 12345.", "é ü 漢字 🙂 ́", "two  spaces\n\nand\tlines ", "<|endoftext|> and <s> are plain here",
    "x" * 3000, " " * 500, "the of the of " * 2000, "Hello, world! It's 12345.", "nul \0 inside", "  ▁",
]


def brute_force(texts):
    """Groups and links from the tokenizers' own files, without any of the library's code."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_TOKENS))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_TOKENS))
    letters = alignment.byte_of_letter()
    found = []
    for text in texts:
        tokens = []
        if text:
            own = a.encode(" " + text, add_special_tokens=False).ids
            tokens.append([(k, bytes(letters[c] for c in a.id_to_token(k))) for k in own])
            tokens.append([(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)])
        if not tokens or any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
            found.append(([], [], "", []))
            continue
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), [k for k, _ in side], strict=True)) for side in tokens]
        common = sorted(ends[0].keys() & ends[1].keys())
        groups = [[[str(k) for end, k in side.items() if low < end <= high] for side in ends] for low, high in zip([0, *common], common, strict=False)]
        found.append(([*ends[0].values()], [*ends[1].values()], ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups), [(ends[0][e], ends[1][e]) for e in common]))
    return found


def test_alignment_matches_brute_force(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in alignment.document_alignments(spark, str(tmp_path)).collect()}
    want = brute_force(TEXTS)
    counts = collections.Counter(link for *_, links in want for link in links)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(got) == len(TEXTS)
    for k, (a, b, groups, links) in enumerate(want):
        row = got[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(links), len(links))
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if a else "")
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)


def test_empty_table_and_clashing_columns(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_TOKENS, alignment.PIECE_TOKENS)]
    docs = spark.createDataFrame([(1, "a text", "x", "kept")], "doc_id long, text string, n_a string, source string")
    assert alignment.with_link_counts(alignment.aligned(docs.limit(0), *paths)).count() == 0
    row = alignment.with_link_counts(alignment.aligned(docs, *paths)).first()
    assert (row.n_a, row.source, row.count_sum) == (2, "kept", 2)


def test_pieces_of_any_size_give_all_overlaps():
    dice = random.Random(4)
    for _ in range(200):
        last = dice.randrange(1, 300)
        a, b = (np.array(sorted({last, *(dice.randrange(1, last + 1) for _ in range(dice.randrange(last)))})) for _ in range(2))
        want = [
            (i, j, end == other)
            for i, end in enumerate(a) for j, other in enumerate(b)
            if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(end, other)
        ]
        assert list(zip(*alignment.overlaps(a, b, dice.randrange(1, 70)), strict=True)) == want


def test_both_byte_encoders_agree():
    encoder = alignment.ByteEncoder(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_TOKENS))
    dice = random.Random(6)
    kinds = [range(32, 127), range(0xA0, 0x3000), range(0x1F300, 0x1F700), [9, 10, 13, 32, 0x85, 0xA0, 0x2003]]
    for _ in range(2000):
        text = "".join(chr(dice.choice(dice.choice(kinds))) for _ in range(dice.randrange(1, 30)))
        assert encoder.encode([text])[0] == encoder.slow.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode([" " * (1 << 21)])[0]) > 0


def test_links_are_looked_up_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 5)
    lengths = [2, 3, 0, 9, 1, 4, 1]
    batch = pa.RecordBatch.from_arrays([pa.array([[0] * n for n in lengths], pa.list_(pa.int32()))], ["linked_a"])
    assert [p.column(0).value_lengths().to_pylist() for p in alignment.link_parts(batch)] == [[2, 3, 0], [9], [1, 4], [1]]
    assert not list(alignment.link_parts(batch.slice(0, 0)))
