import random

import numpy as np
import pyarrow as pa
import pytest

from calibrant.llm import convnet, toxicity
from calibrant.llm.convnet import ConvNet, Encoded, train
from calibrant.llm.toxicity import calibrate_thresholds, fit_toxicity, flag_toxicity
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose

# Made-up words used as insults in these tests.
INSULTS = ("grubnik", "grubniks", "zlorp", "wumpf", "krazzle")


def make_toxic_text(seed):
    tokens = generate_prose(seed, 60).split(" ")
    rng = random.Random(seed)
    tokens.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def encode_texts(*texts):
    return Encoded.of(pa.array(texts, pa.string()))


def test_classifies_held_out_documents_using_full_text(spark):
    rows = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id % 5 == 0 else generate_prose(doc_id, 60),
        )
        for doc_id in range(900)
    ]
    trailing_insult_row = (1000, f"{generate_prose(1, 30_000)} GRUBNIK!")
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
        (5000, 1),
    ]
    result = flag_toxicity(
        documents(
            spark, [*rows, trailing_insult_row, *make_edge_case_rows()], clashing=True
        ),
        labels(spark, label_rows),
    ).collect()

    assert len(result) == len(rows) + 1 + len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in result)
    rows_by_id = {row.doc_id: row for row in result}
    assert (
        sum(
            rows_by_id[doc_id].is_toxic != (doc_id % 5 == 0)
            for doc_id in range(600, 900)
        )
        <= 3
    )
    assert rows_by_id[1000].is_toxic
    assert rows_by_id[9001].score == rows_by_id[9002].score < 0.3


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: labels)
    docs_df = documents(
        spark,
        [(doc_id, f"{doc_id:010d}") for doc_id in range(400)] + [(400, "long " * 1000)],
    )
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(401)]
    )
    assert np.bincount(fit_toxicity(docs_df, labels_df, max_documents=80)).tolist() == [
        60,
        20,
    ]
    assert len(fit_toxicity(docs_df, labels_df, max_bytes=500)) == 50


def test_calibrates_threshold_per_language_with_enough_labels(spark):
    scored_rows = [("en", 0.1, 0), ("en", 0.2, 0), ("en", 0.4, 1), ("en", 0.9, 1)]
    scored_rows += [
        (None, 0.5, 0),
        (None, 0.6, 0),
        (None, 0.8, 1),
        (None, 1.0, 1),
        ("de", 0.95, 1),
    ]
    scores_df = spark.createDataFrame(
        [(n, *row[:2]) for n, row in enumerate(scored_rows)],
        "doc_id long, lang string, score double",
    )
    language_thresholds_df, global_threshold = calibrate_thresholds(
        scores_df, labels(spark, [(n, row[2]) for n, row in enumerate(scored_rows)]), 2
    )
    assert dict(language_thresholds_df.collect()) == pytest.approx(
        {"en": 0.3, None: 0.7}, abs=0.005
    )
    assert global_threshold == pytest.approx(0.7, abs=0.005)


def test_gradients_match_finite_differences():
    texts = encode_texts(
        "red fox runs far", "blue fox", "", "a quiet night by the lake"
    )
    targets = np.array([1, 0, 0, 1])
    trained = train(texts.each_text(), targets, steps=5)
    taps = [tap.astype(float) for tap in trained.taps]
    net = ConvNet(
        trained.embeddings.astype(float),
        taps,
        np.ones(len(taps[0])),
        trained.weights.astype(float),
        np.array([-4.0]),
    )

    def compute_loss():
        return -np.log(np.abs(1 - targets - net.probabilities(texts))).mean()

    embedding_rows, gradients = net.gradients(texts, targets)
    embedding_checks = [
        (net.embeddings[row], gradient)
        for row, gradient in zip(embedding_rows, gradients[0])
    ]
    for params, gradient in [
        *embedding_checks,
        *zip(net.dense_parameters(), gradients[1:]),
    ]:
        for index in np.ndindex(params.shape):
            baseline_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            params[index] -= 1e-7


def test_wider_filters_learn_word_order_and_predictions_are_batch_invariant(
    monkeypatch,
):
    texts = [
        f"{generate_prose(n, 4)} {'dog bites man' if n % 2 else 'man bites dog'}"
        for n in range(400)
    ]
    targets = np.arange(400) % 2
    net = train(encode_texts(*texts[:300]).each_text(), targets[:300], steps=1500)
    batch_probabilities = net.probabilities(encode_texts(*texts[300:]))
    assert ((batch_probabilities > 0.5) == targets[300:]).mean() > 0.9
    assert [
        net.probabilities(encode_texts(text))[0] for text in texts[300:]
    ] == pytest.approx(batch_probabilities, abs=1e-5)
    monkeypatch.setattr(convnet, "BLOCK", 7)
    assert net.probabilities(encode_texts(*texts[300:])) == pytest.approx(
        batch_probabilities, abs=1e-5
    )
