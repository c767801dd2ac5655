"""Test MinHash fingerprints against a Python reference and exact Jaccard similarity."""

from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
    get_shingles,
)
from tests.support import create_df, collect_sorted_rows
from topicworks.llm.fingerprints import DIRECT_PROBES, MinHash, to_hex


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's `xxhash64`, where each value's hash seeds the next."""
    result = 42
    for value in values:
        result = xxh64_intdigest(value, result)
    return result - (result >> 63 << 64)


def int_to_bytes(value, size=4):
    return value.to_bytes(size, "little", signed=True)


def plain_fingerprint(text):
    def get_bin_index(value):
        return (value >> 56) + 128

    shingles = get_shingles((text or "").lower(), 5) or [()]
    hashes = [spark_xxhash64(*map(str.encode, shingle)) for shingle in shingles]
    bins = {get_bin_index(value): value for value in sorted(hashes, reverse=True)}

    def get_bin_value(bin_index):
        if bin_index in bins:
            return bins[bin_index]
        probes = [
            get_bin_index(spark_xxhash64(int_to_bytes(bin_index), int_to_bytes(-n - 1)))
            for n in range(DIRECT_PROBES)
        ]
        probes += sorted(
            bins,
            key=lambda candidate: spark_xxhash64(
                int_to_bytes(bin_index), int_to_bytes(candidate)
            ),
        )
        source_hash = next(bins[probe] for probe in probes if probe in bins)
        return spark_xxhash64(int_to_bytes(bin_index), int_to_bytes(source_hash, 8))

    return "".join(f"{get_bin_value(bin_index) & 15:x}" for bin_index in range(256))


def test_fingerprint_matches_reference_without_python_udfs(spark, capsys):
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(random, num_words) for num_words in (5, 6, 30, 300, 50_000)),
        "x",
    ]
    result = MinHash().add_to(create_documents_df(spark, enumerate(texts)))
    actual = collect_sorted_rows(result.select("doc_id", to_hex(F.col("fingerprint"))))
    assert actual == list(enumerate(map(plain_fingerprint, texts)))
    result.explain()
    assert "Python" not in capsys.readouterr().out
    assert collect_sorted_rows(MinHash().add_to(create_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=512, bits=1), MinHash(2, 128, 16)]
)
def test_jaccard_similarity_estimate_is_unbiased(spark, minhash):
    random = Random(2)
    originals = [
        prose(random, num_words) for num_words in (20, 100, 600) for _ in range(30)
    ]
    pairs = [
        (text, replace_random_words(random, text, text.count(" ") // 15))
        for text in originals
    ]
    pairs += [(originals[0], originals[0]), (originals[-1], prose(random, 9, "east"))]
    fingerprints = [minhash.fingerprint(F.col(name)) for name in ("one", "other")]
    pairs_df = create_df(spark, "one string, other string", pairs)
    errors = []
    for *texts, estimate in collect_sorted_rows(
        pairs_df.select("*", minhash.likeness(*fingerprints))
    ):
        left, right = (get_shingles(text, minhash.shingle_words) for text in texts)
        errors.append(estimate - len(left & right) / len(left | right))
        assert 0 <= estimate <= 1 and (left != right or estimate == 1)
    assert abs(sum(errors) / len(errors)) < 0.015 and max(map(abs, errors)) < 0.17


def test_rejects_non_power_of_two_bit_width():
    with pytest.raises(ValueError, match="power of two"):
        MinHash(bits=3)
