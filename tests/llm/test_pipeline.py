import os

from pyspark.sql import functions as F

import corpus_pipeline
from fluwatch.session import freeze


def test_stages_keep_the_columns_of_the_corpus(spark):
    """Columns named like those that the stages compute come through unchanged."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["kept", "n_words", "failed_rule", "leaks", "_first", "_print", "root", "component_id"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = freeze(stage(spark, docs, folder))
        assert out.columns == docs.columns
        assert out.filter(" OR ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).isEmpty()
        docs = out
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > sizes[0] // 2
    pieces = freeze(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert pieces.select("doc_id").distinct().count() == docs.count()
