import pickle
import subprocess
import sys

import pytest
from pyspark import SparkContext

from firmmatch.llm.lexical_search import rank_documents
from firmmatch.llm.toxicity import score_toxicity
from tests.llm.texts import documents
from tests.rows import frame

LOAD_WITHOUT_THE_PACKAGE = (
    "import pickle, sys; sys.modules['firmmatch'] = None; pickle.load(sys.stdin.buffer)"
)


@pytest.mark.parametrize("operator", [rank_documents, score_toxicity])
def test_broadcast_model_unpickles_without_package_installed(
    spark, monkeypatch, operator
):
    payloads = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: payloads.append(args[1]) or original_broadcast(*args),
    )
    reference_df = frame(
        "doc_id long, toxic int, item_id long, text string", [(0, 1, 0, "words")]
    )
    assert not operator(documents("some words"), reference_df).isEmpty()
    command = [sys.executable, "-c", LOAD_WITHOUT_THE_PACKAGE]
    subprocess.run(command, input=pickle.dumps(payloads[0]), check=True)
