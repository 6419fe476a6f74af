"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is the result of the job of that name, written for
DuckDB over views named like the raw tables.  Files starting with ``_`` hold
shared steps (common table expressions) that a query uses by name.  Tests run
each statement and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"
USES = {
    "_text_mentions.sql": ("sentences", "raw_tags", "clean_mentions", "phrases"),
    "_fact_rows.sql": ("fact_rows", "state_counts", "visit_records", "death_rows", "death_values", "clean_deaths"),
    "_code_graph.sql": ("nodes_clean", "edges_clean", "kept_edges", "undirected", "root_codes",
                        "subtype_pairs", "related_pairs"),
    "_states.sql": ("known_states", "state_counts"),
    "_state_counts.sql": ("state_counts",),
    "_tfidf.sql": ("index_stop", "sentence_terms", "sentence_tf", "sentence_vocab", "sentence_postings"),
}

# Shared steps that build on other shared steps.
DEPENDS = {"_tfidf.sql": ("_text_mentions.sql",)}


def _needs(body: str, names: tuple[str, ...]) -> bool:
    return any(n in body for n in names)


def reference_queries() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` with the shared steps each statement needs prepended."""
    shared = {f: (HERE / f).read_text().split("\n", 1)[1].strip() for f in USES}
    out = {}
    for path in sorted(HERE.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text().strip()
        wanted = {f for f, names in USES.items() if _needs(body, names)}
        wanted |= {d for f in wanted for d in DEPENDS.get(f, ())}
        ctes = [shared[f] for f in USES if f in wanted]
        if ctes:
            if body.upper().startswith("WITH "):
                body = "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
            else:
                body = "WITH " + ",\n".join(ctes) + "\n" + body
        out[path.stem] = body
    return out
