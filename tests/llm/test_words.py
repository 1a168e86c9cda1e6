"""Test the batch helpers against pure-Python reference implementations."""

import subprocess
import sys
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from perkmill import session
from perkmill.llm import arrays, tasks
from perkmill.llm.sketches import SimilarityConfig, sketch_texts
from perkmill.llm.words import shingle_hashes, shingle_set, split_words
from tests.llm.corpus import binary, make_shingles, words_of
from tests.support import collect_sorted

TEXTS = st.lists(st.text("aAb É\xa0\t\n\x0b\x1c\0", max_size=25), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_respect_document_boundaries(texts, width):
    words = split_words(binary(["skipped", *texts])[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [decoded[a:b] for a, b in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    hashes, bounds = shingle_hashes(words, width)
    expected = [make_shingles(words_of(text), width) for text in texts]
    assert [len(set(hashes[a:b])) for a, b in pairwise(bounds)] == list(
        map(len, expected)
    )
    assert len(set(hashes)) == len(set().union(*expected))
    assert [len(shingle_set(text.encode(), width)) for text in texts] == list(
        map(len, expected)
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=5))
def test_segment_sums_and_value_counts(sequences):
    values = np.array(sum(sequences, []), np.int64)
    bounds = arrays.bounds_from_sizes([len(sequence) for sequence in sequences])
    assert arrays.segment_sums(values, bounds).tolist() == list(map(sum, sequences))
    distinct, counts, bounds = arrays.segment_value_counts(values, bounds)
    value_counts = [list(zip(distinct[a:b], counts[a:b])) for a, b in pairwise(bounds)]
    assert value_counts == [sorted(Counter(sequence).items()) for sequence in sequences]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_slices_respect_byte_limit_and_cover_all_input(texts, max_bytes):
    strings = binary(texts)
    parts = [
        strings[part].to_pylist() for part in arrays.slice_by_bytes(strings, max_bytes)
    ]
    assert sum(parts, []) == strings.to_pylist()
    assert all(len(part) == 1 or sum(map(len, part)) <= max_bytes for part in parts)


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return pa.record_batch({"key": keys, "rows": counts})

    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        group_counts = collect_sorted(
            tasks.map_groups(df, "key", count_by_key, "key bigint, rows bigint")
        )
    assert group_counts == [(key, 2 * key + 1) for key in range(20)]


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted(tasks.bounded_sample(spark.range(0, 5000, 1, n), 40))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 40


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        partial(sketch_texts, SimilarityConfig(2), binary(["a b c"]))
    )
    worker_script = (
        "import pickle, sys; sys.modules['perkmill'] = None; "
        "print(pickle.load(sys.stdin.buffer)()[0]['n_shingles'])"
    )
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
        timeout=120,
    )
    assert result.stdout == b"2\n", result.stderr
