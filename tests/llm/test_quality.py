import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import quality, word_vectors
from sunledger.llm.network import fit_network, fit_temperature
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
)

# Low-quality examples are generated by corrupting synthetic text.
TEXT_CORRUPTORS = (
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:4] for _ in range(15)),
)
TEXTS = [
    (
        n,
        (
            TEXT_CORRUPTORS[n % 3](words(n, 60))
            if n % 4 == 0
            else make_text(n, 20 + n % 90)
        ),
    )
    for n in range(100, 400)
]


def labels(spark, records):
    return with_clashing_columns(make_df(spark, "doc_id bigint, quality int", records))


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [(n, int(n % 4 > 0)) for n in range(100, 300)]
    edge_case_labels = [(None, 0), (101, None), (102, 1), (104, 1), (9999, 0)]
    return quality.fit_quality_model(
        documents(spark, TEXTS + make_edge_case_rows()),
        labels(spark, valid_labels + edge_case_labels),
    )


def test_classifies_unlabeled_documents_correctly(spark, model):
    filtered_df = quality.filter_by_quality(documents(spark, TEXTS[200:]), model)
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(300, 400) if n % 4]
    assert_columns_preserved(filtered_df)


def test_score_depends_only_on_full_text(spark, model):
    text_with_corrupt_tail = (
        f"{make_text(1, 3000)} {TEXT_CORRUPTORS[0](words(2, 60_000))}"
    )
    scored = rows(
        documents(spark, [*make_edge_case_rows(), (8, text_with_corrupt_tail)]).select(
            "text", model.score()
        )
    )
    assert len(scored) == len(make_edge_case_rows()) + 1
    for text, score in scored:
        assert 0 <= score <= 1 and score == pytest.approx(
            model.probabilities(pa.array([text or ""]))[0], abs=1e-5
        )
    assert dict(scored)[text_with_corrupt_tail] < quality.MIN_SCORE


def test_saved_model_round_trips_and_is_never_overwritten(spark, model, tmp_path):
    path = str(tmp_path / "quality.npz")
    docs = documents(spark, TEXTS[200:])
    quality.save_quality_model(spark, model, path)
    loaded = quality.load_quality_model(spark, path)
    assert rows(docs.select("doc_id", loaded.score())) == rows(
        docs.select("doc_id", model.score())
    )
    with pytest.raises(FileExistsError):
        quality.save_quality_model(spark, model, path)


@pytest.mark.parametrize(
    ("records", "score"), [([], 1), ([(101, 1)], 1), ([(101, 1), (101, 0)], 0)]
)
def test_score_is_constant_without_both_label_classes(spark, records, score):
    docs = documents(spark, TEXTS[:5])
    assert (
        rows(
            docs.select(quality.fit_quality_model(docs, labels(spark, records)).score())
        )
        == [(score,)] * 5
    )


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_limits_collected_training_examples(spark, monkeypatch):
    example_counts = []
    monkeypatch.setattr(
        quality,
        "fit_network",
        lambda features, *_: example_counts.append(len(features)),
    )
    quality.fit_quality_model(
        documents(spark, TEXTS * 2), labels(spark, [(n, 1) for n in range(1000)]), 10
    )
    assert example_counts == [10]


def test_word_vectors_reflect_shared_context_and_are_invariant_to_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(word_vectors, "_FAN_IN", 2)
    texts = list(enumerate(["the cat sleeps", "the dog sleeps", "one river flows"] * 5))
    vectors, repartitioned_vectors = (
        word_vectors.fit_word_vectors(documents(spark, texts, n)) for n in (1, 5)
    )
    assert np.array_equal(vectors, repartitioned_vectors)
    cat, dog, river = word_vectors.pool_word_vectors(
        pa.array(["cat", "dog", "river"]), vectors
    )[:, : word_vectors.DIMENSIONS]
    assert cat @ dog > cat @ river + 0.3


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    network = fit_network(
        features[:8000], rng.random(8000) < true_probs[:8000], blocks=(1, 1)
    )
    assert (
        np.abs(network.probabilities(features[8000:]) - true_probs[8000:]).mean() < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        4 * logits, rng.random(20_000) < 1 / (1 + np.exp(-logits))
    ) == pytest.approx(4, rel=0.1)
