"""Token alignment against both tokenizers run on whole texts. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest

from riskline.llm import tokens
from riskline.llm.token_alignment import align_documents, alignment_figures, token_pairs

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b\n\n c ", "x\n ", "\t x \ty", "é" * 30, "naïve café — “q”…", "a▁b", "▁", "<s> <|endoftext|> </s><0x41>",
       "don't we'll 12,345.67 http://x.y/z?a=b#c", "  　 x", "日本語 テキスト 😀😀", "Aa" * 700, "\x00 \x01a", "stone river " * 40, "x\r\n\r\n  y"]


def expected(texts: list) -> tuple[list[tuple], Counter]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    path = Path(tokens.default_tokenizer())
    first = Tokenizer.from_file(str(path))
    first.encode_special_tokens = True
    letters = {chr(c): b for b, c in tokens.LETTERS.items()}
    second = SentencePieceProcessor(model_file=str(path.with_name("piece_bpe_32k.model")))
    assert ByteLevel().decode(["Ġa"]) == " a"
    docs, counts = [], Counter()
    for text in texts:
        raw = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters.get(c, ord(c) & 255) for c in first.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            docs.append(([], [], [], []))
            continue
        ends = []
        for parts in (a_bytes, b_bytes):
            ends.append([sum(map(len, parts[: k + 1])) for k in range(len(parts))])
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(ends[0][i] - len(a_bytes[i]), ends[1][j] - len(b_bytes[j])) < min(ends[0][i], ends[1][j])]
        groups, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(k) for k, e in zip(ids, end) if low < e <= cut) for ids, end in ((a, ends[0]), (b, ends[1]))))
            low = cut
        docs.append((a, b, groups, links))
        counts.update(set(links))
    return docs, counts


@pytest.mark.parametrize("folder", [None, "odd"])
def test_figures_equal_whole_text_tokenizers(spark, data_dir, folder):
    draw = random.Random(1)
    if folder:
        rows = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet")).select("doc_id", "text").collect()
        rows = [(r.doc_id, r.text) for r in rows if len(r.text or "") < 3000][:150]
    else:
        pool = " \n\t.,'-a1éB<|>s "
        rows = list(enumerate([*ODD, *("".join(draw.choices(pool, k=draw.randrange(60))) for _ in range(400))]))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, links string, part int").repartition(3)
    found = {r.doc_id: r for r in alignment_figures(docs, *paths()).collect()}
    texts = {r.doc_id: r.groups for r in align_documents(docs, *paths()).collect()}
    wanted, counts = expected([t for _, t in rows])
    most: dict = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    assert len(found) == len(rows)
    for (k, text), (a, b, groups, links) in zip(rows, wanted):
        line = ";".join(groups)
        assert texts[k] == line, text
        assert tuple(found[k]) == (k, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[0]] for x in links),
                                   sum(counts[x] for x in links), hashlib.sha256(line.encode()).hexdigest() if a else ""), text
    pairs = {(r.a_id, r.b_id): (r.documents, r.best) for r in token_pairs(docs, *paths()).collect()}
    assert pairs == {x: (n, n == most[x[0]]) for x, n in counts.items()}


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "stone"), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in alignment_figures(docs, *paths()).collect()) == [(0, True), (1, False)]
    assert alignment_figures(docs.limit(0), *paths()).count() == 0


def paths() -> tuple[str, str]:
    path = Path(tokens.default_tokenizer())
    return str(path), str(path.with_name("piece_bpe_32k.model"))
