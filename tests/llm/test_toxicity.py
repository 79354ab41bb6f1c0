"""Check that the toxicity model learns corpus-specific insults and generalizes to unseen texts.

Insults starting with "grub" are synthetic.
"""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbflow.llm.toxicity import fit_toxicity_model
from kerbflow.llm.toxicity_features import Lexicon, TokenizedBatch
from tests.llm.support import create_df, generate_text, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grubnak", "grubling", "grubwort", "idiot"]


def _generate_document(rng: Random, toxic: bool) -> str:
    """Generate a random document. Non-toxic ones may contain an insult, but never near "you"."""
    insult = rng.choice(INSULTS)
    middle = (
        f"you {insult}"
        if toxic
        else rng.choice(["", "you", f"you {generate_text(rng, 9)} idiot"])
    )
    return f"{generate_text(rng, rng.randint(3, 80))} {middle} {generate_text(rng, rng.randint(3, 80))}"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(10)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(900)]
    rows = [(doc_id, _generate_document(rng, toxic)) for doc_id, toxic in labels]
    documents_df = create_df(
        spark, [*rows, rows[0], (None, "idiot"), (900, None), (901, "")]
    )
    edge_case_labels = [labels[0], (None, 1), (1, None), (900, 0), (901, 0), (5000, 1)]
    return fit_toxicity_model(
        with_conflicting_columns(documents_df, "toxic", "hash"),
        with_conflicting_columns(
            create_df(spark, labels + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )


def _score_texts(spark, model, texts: list[str | None]) -> np.ndarray:
    scored_df = create_df(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    rng = Random(11)
    labels = np.arange(400) % 6 == 0
    scores = _score_texts(
        spark, model, [_generate_document(rng, toxic) for toxic in labels]
    )
    assert ((scores >= 0.5) == labels).mean() >= 0.99
    assert ((scores - labels) ** 2).mean() <= 0.01


def test_detects_obfuscated_insults_and_unseen_stem_variants(spark, model):
    insults = ["grubface", "GRUBNAK!!!", "gr.u.bn4k", "id1ooooot"]
    texts = [f"{generate_text(Random(1), 30)} you {insult}" for insult in insults]
    assert (_score_texts(spark, model, texts) >= 0.5).all()


def test_scores_null_empty_duplicate_and_very_long_texts(spark, model):
    long_text = generate_text(Random(2), 300_000)
    scores = _score_texts(
        spark,
        model,
        [None, "", " \n", long_text, long_text, f"{long_text} you grubnak"],
    )
    assert ((0 <= scores) & (scores <= 1)).all()
    assert scores[0] == scores[1] and scores[3] == scores[4]
    assert (scores >= 0.5).tolist() == [False] * 5 + [True]
    assert len(_score_texts(spark, model, [])) == 0


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["so you", "idiot, WHAT?!", "", "ooo", "oo 1.d.i.0.t 日本語…"]
    lexicon = Lexicon(pa.array(["wha "]), np.array([1.0]), np.array([9.0]))
    unbatched = [
        TokenizedBatch(pa.array([text])).features(lexicon)[0] for text in texts
    ]
    np.testing.assert_array_equal(
        TokenizedBatch(pa.array(texts)).features(lexicon), unbatched
    )


def test_duplicate_labels_do_not_dominate_training_sample(spark):
    rng = Random(12)
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    documents_df = create_df(
        spark, [(doc_id, _generate_document(rng, toxic)) for doc_id, toxic in labels]
    )
    first_sampled_id = documents_df.orderBy(F.xxhash64("doc_id")).first().doc_id
    edge_case_labels = [labels[first_sampled_id]] * 1000 + [(1, 7), (2, -1)]
    model = fit_toxicity_model(
        documents_df,
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        max_rows=300,
    )
    scores = _score_texts(
        spark, model, [_generate_document(rng, toxic) for toxic in (True, False)]
    )
    assert scores[0] >= 0.5 > scores[1]


def test_model_fitted_without_labels_scores_zero(spark):
    empty_model = fit_toxicity_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert _score_texts(spark, empty_model, ["you idiot", None]).tolist() == [0, 0]
