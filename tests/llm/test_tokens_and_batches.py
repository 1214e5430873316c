import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ROWS
from yearcast.llm import batches, jobs, token_codes


@pytest.mark.parametrize("top", [200, 300, 50_000, 2**32 - 1])
def test_any_token_is_read_by_its_number(top):
    rng = np.random.default_rng(top % 97)
    texts = [rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32) for n in (0, 1, 3_000, 0, 513, 511)]
    found = token_codes.TokenFile(token_codes.file_bytes([5, None, 7, 8, 9, 10], texts))
    whole = np.concatenate(texts)
    assert found.doc_ids == [5, None, 7, 8, 9, 10]
    assert all((found.document(i) == t).all() for i, t in enumerate(texts))
    assert all(found.tokens(i, i + 1)[0] == whole[i] for i in range(0, len(whole), 37))


def test_files_hold_what_the_tokenizer_gives(docs, no_docs, folder, monkeypatch):
    files = token_codes.written(docs, folder, jobs.vocabulary(), 2)
    found = token_codes.documents(files).collect()
    whole = Tokenizer.from_file(jobs.vocabulary())
    start, wanted = 0, []
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == wanted
    assert token_codes.documents(token_codes.written(no_docs, folder, jobs.vocabulary(), 2)).collect() == []


def test_boundaries_have_the_least_padding():
    draw = random.Random(5)
    for _ in range(200):
        histogram = {draw.randint(0, 40): draw.randint(1, 9) for _ in range(draw.randint(1, 8))}
        buckets, lengths = draw.randint(1, 5), sorted(histogram)
        padded = lambda ends: sum(min(e for e in ends if e >= n) * count for n, count in histogram.items())
        least = min(padded({*some, lengths[-1]}) for k in range(buckets) for some in itertools.combinations(lengths[:-1], k))
        found = batches.boundaries(histogram, buckets)
        assert len(found) <= buckets and padded(found) == least


def test_batches_keep_the_budget(spark, no_docs):
    rows = [(i, n) for i, n in enumerate([5, 9, 9, 10, 40, 41, 300, 0, None, 7] * 20)] + [(None, 3), (4, 10)]
    found = batches.packed(spark.createDataFrame(rows, "id long, n_tokens long"), buckets=3, token_budget=100).toPandas()
    assert len(found) == len(rows) and (found.n_tokens <= found.padded_length).all()
    for (length, _), batch in found.groupby(["padded_length", "batch"]):
        assert len(batch) == 1 or length * len(batch) <= 100
        assert sorted(batch.place) == list(range(len(batch)))
    assert batches.packed(no_docs.selectExpr("doc_id as id", "doc_id as n_tokens")).collect() == []
