"""Test that task retries do not change results and that operators leave only their output in the shared directory."""

import pytest
from pyspark import TaskContext

from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import assert_results_equal
from tripline.llm.near_dedup import near_duplicate_groups
from tripline.llm.substring_dedup import remove_repeated_words
from tripline.llm.suffix_dedup import remove_repeated_bytes


@pytest.mark.parametrize(
    "operator", [remove_repeated_words, remove_repeated_bytes, near_duplicate_groups]
)
def test_recovers_from_input_task_failures(spark, tmp_path, monkeypatch, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("died on purpose")

    docs = documents(
        spark,
        [
            (n, replace_random_words(generate_text(n % 5, 300), n, n % 3))
            for n in range(30)
        ],
    )
    expected = operator(docs.coalesce(1)).toArrow()
    monkeypatch.setattr("tripline.session.shared_folder", lambda _: str(tmp_path))
    assert_results_equal(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), expected
    )
    assert len(list(tmp_path.iterdir())) == 1
