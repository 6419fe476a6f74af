"""Reports build the tables that several of their steps read only once."""

import pytest

from codeweave.plans import questions


def test_prompts_build_the_facts_once(spark, odd, monkeypatch):
    built = []
    monkeypatch.setattr(questions, "cut_lineage", lambda df: built.append(df) or df.localCheckpoint())
    prompts = questions.assemble_prompts(spark, odd)
    assert len(built) == 1 and "cargado_en" not in prompts._jdf.queryExecution().optimizedPlan().toString()
