from __future__ import annotations

import uuid
from pathlib import Path

from tests.comparing import assert_same_rows
from tests.llm.test_toxicity import make_toxic_text, make_labels_df
from tests.llm.texts import make_corpus_df, random_text
from tripstrata.llm.language_model import LanguageModel
from tripstrata.llm.toxicity import ToxicityModel

ROWS = [
    (doc_id, make_toxic_text(doc_id, 40) if doc_id < 80 else random_text(doc_id, 40))
    for doc_id in range(300)
]


def to_remote_uri(spark, local_dir: Path) -> str:
    """Mount a local directory at a ViewFs URI that only Spark can open, to simulate an object store."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./model", local_dir.as_uri()
    )
    return f"viewfs://{mount_table}/model"


def test_toxicity_model_scores_match_after_loading_from_remote_storage(spark, tmp_path):
    documents_df = make_corpus_df(spark, ROWS)
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 80)) for doc_id, _ in ROWS]
    )
    fitted = ToxicityModel.fit(documents_df, labels_df, path=str(tmp_path))
    loaded = ToxicityModel.load(spark, remote_uri := to_remote_uri(spark, tmp_path))
    assert all(
        table.folder.startswith(remote_uri)
        for table in (loaded.stems, loaded.words, loaded.pairs)
    )
    assert_same_rows(loaded.score(documents_df), fitted.score(documents_df))
    assert loaded.drop_toxic(documents_df).count() == 220


def test_language_model_scores_match_after_loading_from_remote_storage(spark, tmp_path):
    documents_df = make_corpus_df(spark, ROWS)
    fitted = LanguageModel.fit(documents_df, path=str(tmp_path))
    loaded = LanguageModel.load(spark, remote_uri := to_remote_uri(spark, tmp_path))
    assert all(
        table.folder.startswith(remote_uri)
        for table in (loaded.vocabulary, *loaded.ngrams)
    )
    assert_same_rows(loaded.score(documents_df), fitted.score(documents_df))
