"""Every column of the corpus jobs' results against plain Python (personal data and texts are made up for the test)."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from postmart.llm import jobs, packing
from postmart.session import new_output_root

TEXTS = [
    None, "", "  \n\t", "One two", "a b c d e f", "A B c d e f", "x@mail.example.com, 10.0.0.256 10.0.0.1.7 😀 10.1.2.3", "é x.y+z@a-b.co 4111 1111 1111 1111",
    "call +49 (30) 1234-5678 or +12 34, card 4111111111111112", "12" * 40, "@a.b @ a@b a.b@c.d@e.f", "word " * 9000, " one\x1ctwo\x0bthree four",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def folder(spark):
    root = new_output_root(spark, "corpus-jobs-test")
    rows = [(k, text, "a" if k % 2 else None) for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{root}/documents.parquet")
    return root


def valid(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(spark, folder):
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        spans = {kind: [m.span() for m in re.finditer(pattern, text or "") if valid(kind, m[0])] for kind, pattern in PATTERNS.items()}
        assert [got[k][f"n_{kind}"] for kind in PATTERNS] == [len(found) for found in spans.values()]
        listed = [f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in found]
        assert got[k].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(got[k].spans.split(",")) or not listed


def test_fingerprints(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + size]), 42) for k in range(len(words) - size + 1)] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, other in enumerate(prints) if (mine ^ other).bit_count() <= 2) for mine in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert got == {k: (f"{mine:016x}", group[k]) for k, mine in enumerate(prints)}


def test_packed_pieces(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)), set()
    for k, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            piece = ids[start:start + 4096]
            want.add((k, start // 4096, start, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())))
    got = jobs.packed_sequences(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r)[:5] for r in got} == want
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in got) // 4096)
