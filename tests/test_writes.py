"""Jobs that write: a rerun into the same folder publishes a new version with identical tables."""

import tempfile

from codeweave.plans import facts, graph, reports
from codeweave.sources import warehouse as wh
from compare import canon


def test_rerun_into_same_folder_gives_identical_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="facts-out-")
    first = canon(facts.build_fact_tables(spark, sf001, out).collect())
    v1 = wh.current_version(spark, out)
    second = canon(facts.build_fact_tables(spark, sf001, out).collect())
    v2 = wh.current_version(spark, out)
    assert v1 != v2 and first == second


def test_graph_tables_and_warehouse_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="graph-out-")
    edges = graph.clean_code_graph(spark, sf001, out)
    version = wh.current_version(spark, out)
    assert wh.read(spark, version, "cie10_edges").count() == edges.filter("status = 'kept'").count()
    counts = {r["table_name"]: r["n_rows"] for r in reports.build_warehouse(spark, sf001).collect()}
    assert counts["cie10_edges"] == edges.filter("status = 'kept'").count()
    assert spark.sql("SELECT count(*) FROM v_eventos").first()[0] == counts["fact_defunciones"] + counts["fact_urgencias"]


def test_unfinished_version_is_not_read(spark, sf001):
    out = tempfile.mkdtemp(prefix="partial-")
    facts.build_fact_tables(spark, sf001, out)
    done = wh.current_version(spark, out)
    # a later refresh that stopped before its completion mark
    spark.range(3).write.parquet(f"{out}/v99999999999999-stopped/fact_defunciones")
    assert wh.current_version(spark, out) == done


def test_missing_input_table_fails_before_writing(spark):
    import os

    import pytest

    from codeweave.sources.tables import MissingInputError
    empty = tempfile.mkdtemp(prefix="no-inputs-")
    out = tempfile.mkdtemp(prefix="no-output-")
    with pytest.raises(MissingInputError):
        reports.build_warehouse(spark, empty, out)
    assert os.listdir(out) == []
