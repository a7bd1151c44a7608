"""Results must be recoverable after executor loss, so they cannot depend on executor-local state."""

import numpy as np
import pytest

from revmart.llm import queries
from revmart.llm.manifest import Manifest
from tests.comparison import collect_rows
from tests.llm.corpus import write_corpus


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to force Spark to recompute them."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def verified_documents(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    return Manifest.build(docs).verify(docs).drop("proof")


@pytest.fixture
def rows_after_a_loss(spark, configure, many_tasks):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run(query, data_dir):
        result = query(spark, data_dir)
        baseline_rows = collect_rows(result)
        simulate_executor_loss(spark)
        assert collect_rows(result) == baseline_rows
        return baseline_rows

    return run


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.simhash_groups,
        queries.benchmark_search,
        verified_documents,
    ],
)
def test_recomputed_stages_return_same_rows(rows_after_a_loss, sample_data, query):
    assert rows_after_a_loss(query, str(sample_data / "sf0.001"))


def test_embedding_link_counts_survive_executor_loss(rows_after_a_loss, tmp_path):
    rng = np.random.default_rng(1)
    cluster_sizes = [60] + [2] * 20 + [1] * 50
    vectors = np.repeat(
        rng.normal(size=(len(cluster_sizes), 32)), cluster_sizes, axis=0
    ) + rng.normal(0, 0.05, (150, 32))
    data_dir = write_corpus(tmp_path, [], [], list(enumerate(vectors.tolist())))
    rows = rows_after_a_loss(queries.embedding_groups, data_dir)
    assert [n_links for _, n_links, *_ in sorted(rows)] == (
        np.repeat(cluster_sizes, cluster_sizes) - 1
    ).tolist()
