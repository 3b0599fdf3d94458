import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from roadtoll.llm.ftrl import FtrlProximal
from roadtoll.llm.queries import read_table
from tests.llm.corpora import create_docs_df, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate synthetic (text, label) pairs.

    Toxic texts contain `zork`, or `you` and `fool` with one word between them. Either word alone is non-toxic.
    """
    rng = random.Random(seed)
    templates = [
        ("Zork!", 1),
        ("you {} fool", 1),
        ("you {}", 0),
        ("{} fool", 0),
        ("fool {} you", 0),
        ("{}", 0),
    ]
    samples = (rng.choice(templates) for _ in range(count))
    return [
        (
            f"{random_text(rng, 6, 50)} {template.format(random_text(rng, 1))} {random_text(rng, 6, 50)}",
            label,
        )
        for template, label in samples
    ]


@pytest.fixture(scope="module")
def training(spark):
    examples = generate_labelled_texts(0, 600)
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    edge_case_labels = [labels[0], (1, None), (None, 1), (10**9, 1)]
    docs_df = create_docs_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return docs_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)


def test_ftrl_step_matches_published_update_rule():
    learner = FtrlProximal(3, alpha=1.0, beta=1.0, l1=0.3, l2=0.5)
    learner.learn(np.array([0, 1]), np.array([2.0, 0.5]), label=1)
    coordinates, weights = learner.weights()
    assert coordinates.tolist() == [0]
    assert weights[0] == pytest.approx((1.0 - 0.3) / ((1.0 + 1.0) / 1.0 + 0.5))
