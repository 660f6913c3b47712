"""Test shard assignment against a bit-by-bit reference implementation, and the write/read round trip."""

from collections import Counter, defaultdict

from pyspark.sql.functions import lit, octet_length, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_no_python_udfs,
    read_table_rows,
)
from tests.support import assert_results_equal, data_folder, collect_sorted_rows
from tripline.llm import queries, sharding
from tripline.llm.sharding import SHARD_BYTES, assign_shards, write_shards


def brute_force(docs_df, max_bytes):
    hashed_df = docs_df.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("bits"),
        octet_length("text").alias("size"),
    )

    def split_bucket(prefix, rows):
        if len(rows) == 1 or sum(size for *_, size in rows) <= max_bytes:
            return [(doc_id, f"h{prefix}", len(prefix)) for doc_id, *_ in rows]
        children = {
            prefix + bit: [row for row in rows if row[1][len(prefix)] == bit]
            for bit in "01"
        }
        return [row for child in children.items() for row in split_bucket(*child)]

    return sorted(
        split_bucket(
            "",
            [
                (doc_id, f"{bits % 2**64:064b}", size)
                for doc_id, bits, size in collect_sorted_rows(hashed_df)
            ],
        )
    )


def sizes_by_shard(assignments):
    sizes = defaultdict(list)
    for shard, size in collect_sorted_rows(assignments, "shard", "n_bytes"):
        sizes[shard].append(size)
    return sizes


def test_only_oversized_buckets_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_FURTHER_BITS", 3)
    rows = [
        *((n, generate_text(n, n % 30)) for n in range(300)),
        *((1000 + n, "x" * 1000) for n in range(60)),
    ]
    docs_df = documents(spark, [*rows, (7777, "y" * 10**6)])
    assigned_df = assign_shards(docs_df, 1000)
    assert has_no_python_udfs(assigned_df)
    assert collect_sorted_rows(assigned_df, "doc_id", "shard", "depth") == brute_force(
        docs_df, 1000
    )


def test_corpus_growth_only_moves_documents_to_child_shards(spark):
    rows = [(n, generate_text(n, 10)) for n in range(260)]
    assigned_dfs = (
        assign_shards(documents(spark, subset), 1000) for subset in (rows[:200], rows)
    )
    before, after = (collect_sorted_rows(df, "doc_id", "shard") for df in assigned_dfs)
    assert all(new.startswith(old) for (_, old), (_, new) in zip(before, after))
    assert 0 < sum(old == new for old, new in zip(before, after)) < 200


def test_edge_case_and_duplicate_rows_round_trip_within_size_limit(spark, tmp_path):
    docs_df = documents(
        spark,
        [*[(1, "é" * 20)] * 25, *[(2, "z" * 300)] * 2, *EDGE_CASE_ROWS],
        clashing=True,
    )
    written_df = write_shards(
        docs_df.withColumn("shard", lit(1)), str(tmp_path / "shards"), 100
    )
    assert_results_equal(written_df.select(*docs_df.columns), docs_df)
    sizes = sizes_by_shard(written_df)
    assert all(
        sum(doc_sizes) <= 100 or doc_sizes == [300] for doc_sizes in sizes.values()
    )
    assert Counter(path.parent.name for path in tmp_path.rglob("*.parquet")) == {
        f"shard={name}": 1 for name in sizes
    }


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0


def test_hash_shards_query_assigns_all_documents_within_size_limit(spark):
    folder = data_folder("sf0.1")
    assignments = queries.hash_shards(spark, folder).toArrow()
    assert collect_sorted_rows(assignments, "doc_id", "n_bytes") == sorted(
        (doc_id, len(text.encode())) for doc_id, text in read_table_rows(folder)
    )
    assert all(
        sum(doc_sizes) <= SHARD_BYTES
        for doc_sizes in sizes_by_shard(assignments).values()
    )
