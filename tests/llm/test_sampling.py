"""Test the size limits of classifier training samples."""

from tallywatch.llm.sampling import stratified_sample
from tests.llm.corpora import documents


def test_byte_limit_keeps_prefix_of_class_interleaved_sample(spark):
    docs_df = documents(spark, ((n, f"{n:010d}", "ab"[n % 2]) for n in range(200)))
    labels_df = docs_df.selectExpr("doc_id", "lang AS label")
    full_sample = stratified_sample(docs_df, labels_df, per_class=20, max_bytes=10_000)
    capped_sample = stratified_sample(
        docs_df.repartition(5), labels_df, per_class=20, max_bytes=75
    )
    assert full_sample.labels.tolist() == [0, 1] * 20
    assert capped_sample.texts.to_pylist() == full_sample.texts.to_pylist()[:7]
