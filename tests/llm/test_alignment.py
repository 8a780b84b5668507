"""Token alignments against a plain walk over the byte ends of both tokenizers' tokens."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

import expected
from logmill.llm import alignment, queries
from logmill.llm.bpe import _byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a", "  two  spaces \n\t x ", "</s> <unk> <|endoftext|> <s>", "é ß 😀 漢字", "z" * 9000 + " b", " ".join("word another" for _ in range(3000)), "a", "▁ under", "x\x00y", "ﬁ é"]


@pytest.fixture(scope="module")
def plain():
    """The expected rows of ``{doc_id: text}``."""
    a = Tokenizer.from_file(os.path.join(FOLDER, queries.VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, queries.PIECES))
    alphabet, names = _byte_alphabet(), {i: t for t, i in a.get_vocab().items()}
    bytes_of_a = lambda i: bytes(alphabet[c] for c in names[i])
    bytes_of_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def ends(parts):
        out = [0]
        for p in parts:
            out.append(out[-1] + len(p))
        return out[1:]

    def rows(docs):
        found = {}
        for key, text in docs.items():
            raw = f" {text}".encode()
            ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
            parts = [bytes_of_a(i) for i in ids[0]], [bytes_of_b(i) for i in ids[1]]
            if not text or any(b"".join(p) != raw for p in parts):
                found[key] = (0, 0, [], "")
                continue
            end_a, end_b = ({e: i + 1 for i, e in enumerate(ends(p))} for p in parts)
            groups, links, x, y = [], [], 0, 0
            for e in sorted(end_a.keys() & end_b.keys()):
                i, j = end_a[e], end_b[e]
                groups.append(",".join(map(str, ids[0][x:i])) + "|" + ",".join(map(str, ids[1][y:j])))
                links.append((ids[0][i - 1], ids[1][j - 1]))
                x, y = i, j
            found[key] = (len(ids[0]), len(ids[1]), links, expected.sha(";".join(groups)))
        n, best = Counter(p for f in found.values() for p in f[2]), Counter()
        for (_, j), k in n.items():
            best[j] = max(best[j], k)
        return {key: (na, nb, len(p), len(p), sum(n[x] == best[x[1]] for x in p), sum(n[x] for x in p), sha) for key, (na, nb, p, sha) in found.items()}

    return rows


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_sample_table(spark, plain):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert by_id(queries.token_alignment(spark, folder)) == plain(docs)


@pytest.mark.parametrize("texts", [ODD, []])
def test_odd_rows(spark, plain, tmp_path, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "2 as links", "3 as n_a")
    df.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    assert by_id(queries.token_alignment(spark, str(tmp_path))) == plain(dict(enumerate(texts)))


def test_windows_are_remembered_within_bounds():
    with open(os.path.join(FOLDER, queries.PIECES), "rb") as f:
        aligner = alignment.Aligner(alignment.without_special(queries.vocabulary()), f.read(), most=20)
    texts = [f"some words {i} and more words {i * i}" for i in range(40)] + ["y" * 5000]
    pairs = aligner.tokens(texts)
    once = [list(aligner.align([p])) for p in pairs]
    assert len(aligner.known) <= 40 and all(len(k) <= 200 for k in aligner.known)
    assert [x for o in once for x in o] == list(aligner.align(pairs))
