"""Score document quality with a subword embedding classifier trained on a bounded sample of labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from acclaim.llm.batches import BatchIterator, map_partitions, map_slices
from acclaim.llm.documents import select_id_and_text
from acclaim.llm.subwords import SubwordModel, Training, extract_document_features


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> SubwordModel:
    """Train on the full texts of at most `training.sample_rows` documents that have a `(doc_id, label)` row.

    Sampling is hash-based, so reruns produce the same model. Training runs in a single task. Labels other than 0 and 1,
    null ids and labels without a document are ignored. Duplicate rows count once, and a document with both labels is an
    example of both classes. Null texts are treated as empty. Without examples, the model scores everything 0.5.
    """
    texts = select_id_and_text(docs)
    doc_ids = texts.select("doc_id").distinct()
    valid_labels = (
        labels.select("doc_id", "label")
        .where("label IN (0, 1)")
        .distinct()
        .join(doc_ids, "doc_id")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        training.sample_rows
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", col("label").cast("int"))
        .distinct()
    )
    sample = examples.orderBy(xxhash64("text"), "label").limit(training.sample_rows)

    def fit_partition(batches: BatchIterator) -> Iterator[list]:
        features, targets = [], []
        for batch in batches:
            features += extract_document_features(batch["text"], training)
            targets += batch["label"].to_pylist()
        model = SubwordModel.fit(features, targets, training)
        yield [[model.embeddings.ravel()], [model.output.ravel()], [model.bias]]

    sorted_sample = sample.repartition(1).sortWithinPartitions("text", "label")
    model_params = map_partitions(
        sorted_sample,
        fit_partition,
        "embeddings array<float>, output array<double>, bias array<double>",
    ).toArrow()
    if not len(model_params):
        return SubwordModel.fit([], [], training)
    embeddings, output, bias = (
        np.array(column[0].values) for column in model_params.columns
    )
    return SubwordModel(
        training, embeddings.reshape(training.buckets, -1), output.reshape(-1, 2), bias
    )


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `(doc_id, score)` for each input row: the probability of label 1, based solely on the full text.

    Null or empty texts get the model's prior. Null and duplicate ids pass through, identical texts get equal scores,
    and empty input returns no rows. No shuffle is needed; the model's size is fixed by its buckets and dimensions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], broadcast_model.value.probabilities(batch["text"])]

    return map_slices(
        select_id_and_text(docs), score_batch, "doc_id long, score double"
    )
