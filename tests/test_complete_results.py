"""Results cover all of their input: prompts, large lexicons, refreshes that fail their checks."""

import tempfile

import pytest
from codeweave.operators import text as tx
from codeweave.sources import warehouse as wh


def test_large_and_small_lexicons_tag_alike(spark, monkeypatch):
    sentences = spark.createDataFrame([(1, 1, "Consumo de alcohol y vino."), (1, 2, "Nada.")], "doc_id long, sent_id int, sentence string")
    lexicon = spark.createDataFrame([(0, "alcohol", "F10"), (1, "", "F11"), (2, "vino", "F10"), (3, None, "F12")],
                                    "priority int, keyword string, code string")
    small = sorted(tx.tag_mentions(sentences, lexicon).collect())
    monkeypatch.setattr(tx, "MAX_INLINE_LEXICON", 1)
    assert sorted(tx.tag_mentions(sentences, lexicon).collect()) == small
    assert len(small) == 1


def test_refresh_that_fails_its_check_leaves_the_old_version_current(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    first = wh.publish(spark, root, {"t": spark.range(2)})

    def refuse(version):
        raise ValueError("bad rows")
    with pytest.raises(ValueError):
        wh.publish(spark, root, {"t": spark.range(3)}, check=refuse)
    assert wh.current_version(spark, root) == first
    assert wh.publish(spark, root, {"t": spark.range(4)}) > first
