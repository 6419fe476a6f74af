"""The code graph: cleaning, expansion of codes, centrality and communities.

Vertices and edges are DataFrames.  Iterative measures (betweenness,
communities) are written as level-by-level or round-by-round DataFrame steps whose
state is cut with ``checkpoint()`` into the shared checkpoint folder, so a lost
executor only recomputes the last step and plans stay short.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..domain import HIERARCHY_RELATION, UNSPECIFIED_RELATION
from ..functions.text import clean_code, normalize_label, trim_ws
from ..session import cut_lineage


# ---------------------------------------------------------------- cleaning

def clean_nodes(nodes: DataFrame) -> DataFrame:
    """One vertex per cleaned code, from the row with the lowest ``fila``.

    ``descripcion`` is the label with accents stripped (NFKD, marks removed),
    trimmed and inner white space collapsed; case is kept and null stays null.
    """
    rows = nodes.select(
        clean_code(F.col("code")).alias("code"),
        F.struct(normalize_label(F.col("label")).alias("descripcion"), F.col("level"),
                 clean_code(F.col("parent")).alias("parent"), F.col("category")).alias("row"),
        "fila",
    )
    return (rows.groupBy("code").agg(F.min_by("row", "fila").alias("row"))
            .select("code", "row.descripcion", "row.level", "row.parent", "row.category"))


def clean_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct directed edges with a status: ``kept`` if both ends are known vertices.

    Each ``(source, target, rel_type)`` is taken from its lowest ``fila``; a null or
    blank relation becomes ``UNSPECIFIED`` and a null end is rejected.
    """
    rel = trim_ws(F.col("relation"))
    rows = edges.select(
        clean_code(F.col("source")).alias("source"),
        clean_code(F.col("target")).alias("target"),
        F.when(rel.isNull() | (rel == ""), F.lit(UNSPECIFIED_RELATION)).otherwise(rel).alias("rel_type"),
        F.struct("fila", "evidence").alias("row"),
    )
    distinct = (rows.groupBy("source", "target", "rel_type").agg(F.min("row").alias("row"))
                .select("source", "target", "rel_type", "row.evidence", "row.fila"))
    known = vertices.select(F.col("code").alias("_v")).distinct()
    src_ok = known.withColumnRenamed("_v", "source").withColumn("_s", F.lit(True))
    dst_ok = known.withColumnRenamed("_v", "target").withColumn("_t", F.lit(True))
    flagged = distinct.join(src_ok, "source", "left").join(dst_ok, "target", "left")
    status = F.when(F.col("_s").isNotNull() & F.col("_t").isNotNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    return flagged.select("source", "target", "rel_type", "evidence", "fila", status.alias("status"))


def kept_edges(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("status") == "kept").drop("status")


# ---------------------------------------------------------------- graph forms

def undirected_edges(edges: DataFrame) -> DataFrame:
    """Simple undirected graph: one ``(a, b)`` with ``a < b`` per linked pair of distinct ends."""
    return (edges.filter(F.col("source") != F.col("target"))
            .select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b"))
            .distinct())


def edge_ends(edges: DataFrame) -> DataFrame:
    """Vertices of a graph given by its edges: every distinct end."""
    return (edges.select(F.explode(F.array("source", "target")).alias("code"))
            .filter(F.col("code").isNotNull()).distinct())


def adjacency(undirected: DataFrame) -> DataFrame:
    """Both directions of every undirected edge, as ``(u, v)``."""
    return (undirected.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(undirected.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def graph_summary(edges: DataFrame) -> DataFrame:
    """Vertex and edge counts of the directed and the undirected simple graph."""
    n_vertices = edge_ends(edges).select(F.count(F.lit(1))).scalar()
    directed = edges.select("source", "target").distinct().agg(F.count(F.lit(1)).alias("n_edges"))
    undirected = undirected_edges(edges).agg(F.count(F.lit(1)).alias("n_edges"))
    return (directed.select(F.lit("directed").alias("form"), n_vertices.alias("n_vertices"), "n_edges")
            .unionByName(undirected.select(F.lit("undirected").alias("form"),
                                           n_vertices.alias("n_vertices"), "n_edges")))


# ---------------------------------------------------------------- code expansion

def roots(vertices: DataFrame, level: int = 1) -> DataFrame:
    return vertices.filter(F.col("level") == level).select(F.col("code").alias("root"))


def subtypes(edges: DataFrame, root_codes: DataFrame,
             relation: str = HIERARCHY_RELATION) -> DataFrame:
    """Direct subtypes: targets of outgoing hierarchy edges of each root."""
    hier = edges.filter(F.col("rel_type") == relation).select(
        F.col("source").alias("root"), F.col("target").alias("subtype"))
    return hier.join(root_codes, "root", "left_semi").distinct()


def related_codes(edges: DataFrame, root_codes: DataFrame,
                  relation: str = HIERARCHY_RELATION) -> DataFrame:
    """Clinically linked roots: targets of outgoing non-hierarchy edges whose code has no dot."""
    links = edges.filter((F.col("rel_type") != relation) & ~F.col("target").contains(".")).select(
        F.col("source").alias("root"), F.col("target").alias("related"))
    return links.join(root_codes, "root", "left_semi").distinct()


def expand_codes(subtype_pairs: DataFrame, related_pairs: DataFrame,
                 root_codes: DataFrame) -> DataFrame:
    """Root, its subtypes, its related roots and their subtypes (one hop each)."""
    s = subtype_pairs.select("root", F.col("subtype").alias("cie10_code"))
    r = related_pairs.select("root", F.col("related").alias("cie10_code"))
    via = related_pairs.join(subtype_pairs.withColumnRenamed("root", "related"), "related").select(
        "root", F.col("subtype").alias("cie10_code"))
    me = root_codes.select("root", F.col("root").alias("cie10_code"))
    return me.unionByName(s).unionByName(r).unionByName(via).distinct()


def expanded_totals(events: DataFrame, expansion: DataFrame, vertices: DataFrame) -> DataFrame:
    """Totals per (root, code, year) over the codes of each root's expansion.

    Facts are aggregated to (code, year) before the join, so the join input is
    bounded by codes times years, not by fact rows.
    """
    per_code_year = events.groupBy("cie10_code", "anio").agg(F.sum("valor").cast("bigint").alias("total"))
    desc = vertices.select(F.col("code").alias("cie10_code"), "descripcion")
    return (expansion.join(per_code_year, "cie10_code")
            .join(desc, "cie10_code", "left")
            .select("root", "cie10_code", "anio", "descripcion", "total"))


# ---------------------------------------------------------------- centrality

def degree_centrality(undirected: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Degree and ``degree / (n - 1)`` of every vertex of the undirected graph.

    ``vertices`` (a ``code`` column) lists vertices that may have no undirected
    edge, such as the end of a self-loop; they get degree 0.
    """
    deg = (undirected.select(F.explode(F.array("a", "b")).alias("code"))
           .groupBy("code").agg(F.count(F.lit(1)).alias("degree")))
    if vertices is not None:
        deg = (vertices.select("code").distinct().join(deg, "code", "left")
               .select("code", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))
    n = deg.select(F.count(F.lit(1))).scalar()
    return deg.select("code", "degree",
                      F.try_divide(F.col("degree").cast("double"), (n - 1).cast("double"))
                      .alias("degree_centrality"))


# Upper bound on (source, vertex) state rows per batch of BFS sources.
MAX_PAIRS_PER_BATCH = 50_000_000


def betweenness(undirected: DataFrame, vertices: DataFrame | None = None,
                source_batches: int | None = None) -> DataFrame:
    """Exact unweighted betweenness (Brandes), normalized over unordered pairs.

    All sources expand together, one BFS level per step: ``(s, v, sigma)`` rows of
    the frontier join the adjacency, path counts add up per ``(s, w)`` and already
    reached pairs are removed by an anti join.  The backward pass accumulates
    ``delta(s, v) = sum sigma(s, v) / sigma(s, w) * (1 + delta(s, w))`` level by level.
    State grows with sources times vertices, so ``source_batches`` splits the sources
    into hash batches that run one after another and add up; by default enough
    batches to keep each under ``MAX_PAIRS_PER_BATCH`` pairs.
    """
    adj, vertices = _reachable(undirected, vertices)
    n = vertices.count()
    if n <= 2:
        return vertices.select("code", F.lit(0.0).alias("betweenness"))
    return _dependency_sums(adj, vertices, vertices, n, source_batches).select(
        "code", (F.col("delta") / F.lit(float((n - 1) * (n - 2)))).alias("betweenness"))


def estimated_betweenness(undirected: DataFrame, sources: int, vertices: DataFrame | None = None, confidence: float = 0.95,
                          seed: int = 0) -> DataFrame:
    """Betweenness estimated from the shortest paths of ``sources`` random vertices: ``(code, betweenness, error)``.

    For graphs too large for :func:`betweenness`, as the work grows with the number of sources.  With probability ``confidence`` the exact
    values of all vertices lie within ``error`` of the estimate (Hoeffding's bound for each vertex, shared out over all of them).  With as
    many sources as vertices the result is exact and the error 0.
    """
    adj, vertices = _reachable(undirected, vertices)
    n = vertices.count()
    k = min(sources, n)
    if n <= 2:
        return vertices.select("code", F.lit(0.0).alias("betweenness"), F.lit(0.0).alias("error"))
    drawn = cut_lineage(vertices.orderBy(F.xxhash64("code", F.lit(seed)), "code").limit(k))
    error = 0.0 if k == n else n / (n - 1) * math.sqrt(math.log(2 * n / (1 - confidence)) / (2 * k))
    return _dependency_sums(adj, vertices, drawn, n).select(
        "code", (F.col("delta") * F.lit(n / k / ((n - 1) * (n - 2)))).alias("betweenness"), F.lit(error).alias("error"))


def _reachable(undirected: DataFrame, vertices: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(adjacency, all vertices)."""
    adj = cut_lineage(adjacency(undirected))
    reached = adj.select(F.col("u").alias("code"))
    if vertices is not None:
        reached = reached.unionByName(vertices.select("code"))
    return adj, cut_lineage(reached.distinct())


def _dependency_sums(adj: DataFrame, vertices: DataFrame, sources: DataFrame, n: int, batches: int | None = None) -> DataFrame:
    """``(code, delta)``: how much the shortest paths from all sources depend on each vertex."""
    if batches is None:
        batches = max(1, -(-sources.count() * n // MAX_PAIRS_PER_BATCH))
    deps = reduce(DataFrame.unionByName, [
        _brandes_dependencies(adj, sources if batches == 1 else sources.filter(F.pmod(F.xxhash64("code"), F.lit(batches)) == batch))
        for batch in range(batches)])
    per_vertex = deps.groupBy(F.col("v").alias("code")).agg(F.sum("delta").alias("delta"))
    return vertices.join(per_vertex, "code", "left").select("code", F.coalesce("delta", F.lit(0.0)).alias("delta"))


def _brandes_dependencies(adj: DataFrame, sources: DataFrame) -> DataFrame:
    """``(s, v, delta)`` for every source in ``sources`` and every vertex reached at depth >= 1."""
    out_edges = adj.select(F.col("u").alias("v"), F.col("v").alias("w"))
    in_edges = adj.select(F.col("v").alias("w"), F.col("u").alias("v"))
    frontier = cut_lineage(sources.select(F.col("code").alias("s"), F.col("code").alias("v"),
                                          F.lit(1.0).alias("sigma")))
    visited = frontier.select("s", "v")
    levels = [frontier]
    while True:
        step = (frontier.join(out_edges, "v").groupBy("s", "w").agg(F.sum("sigma").alias("sigma"))
                .select("s", F.col("w").alias("v"), "sigma")
                .join(visited, ["s", "v"], "left_anti"))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        levels.append(step)
        visited = cut_lineage(visited.unionByName(step.select("s", "v")))
        frontier = step
    # backward pass, deepest level first
    below = levels[-1].select("s", "v", "sigma", F.lit(0.0).alias("delta"))
    parts = [below.select("s", "v", "delta")]
    for d in range(len(levels) - 2, 0, -1):
        coef = (below.select("s", F.col("v").alias("w"), ((1.0 + F.col("delta")) / F.col("sigma")).alias("c"))
                .join(in_edges, "w").groupBy("s", "v").agg(F.sum("c").alias("c")))
        below = cut_lineage(levels[d].join(coef, ["s", "v"], "left")
                            .select("s", "v", "sigma",
                                    (F.col("sigma") * F.coalesce(F.col("c"), F.lit(0.0))).alias("delta")))
        parts.append(below.select("s", "v", "delta"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def centrality_table(degree: DataFrame, between: DataFrame) -> DataFrame:
    """Degree and betweenness side by side per code, zero-filled and ranked."""
    both = degree.select("code", "degree_centrality").join(between, "code", "full")
    return (both.select("code", F.coalesce("degree_centrality", F.lit(0.0)).alias("degree_centrality"),
                        F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"))
            .orderBy(F.col("degree_centrality").desc(), F.col("betweenness").desc(), "code"))


def top_edge_pairs(edges: DataFrame, k: int = 50) -> DataFrame:
    """Ordered (source, target) pairs with the most stored edges of a non-null type."""
    return (edges.filter(F.col("rel_type").isNotNull())
            .groupBy("source", "target").agg(F.count_distinct("rel_type").alias("n"))
            .orderBy(F.col("n").desc(), "source", "target").limit(k))


def top_degree_subgraph(undirected: DataFrame, degree: DataFrame, k: int = 15) -> DataFrame:
    """Edges of the subgraph induced by the ``k`` highest-degree vertices (ties by code)."""
    top = degree.orderBy(F.col("degree").desc(), "code").limit(k).select("code")
    return (undirected.join(top.withColumnRenamed("code", "a"), "a", "left_semi")
            .join(top.withColumnRenamed("code", "b"), "b", "left_semi")
            .select(F.col("a").alias("code_a"), F.col("b").alias("code_b")))


# ---------------------------------------------------------------- communities

def modularity(undirected: DataFrame, membership: DataFrame) -> DataFrame:
    """One-row modularity ``sum_c L_c / m - (D_c / 2m)^2`` of a ``(code, community)`` partition."""
    m = undirected.select(F.count(F.lit(1))).scalar()
    return _modularity_frame(undirected, membership, m)


def _modularity_frame(undirected: DataFrame, membership: DataFrame, m) -> DataFrame:
    ca = membership.select(F.col("code").alias("a"), F.col("community").alias("ca"))
    cb = membership.select(F.col("code").alias("b"), F.col("community").alias("cb"))
    e = undirected.join(ca, "a").join(cb, "b")
    per_comm = (e.select(F.explode(F.array(
        F.struct(F.col("ca").alias("c"), (F.col("ca") == F.col("cb")).cast("int").alias("inner")),
        F.struct(F.col("cb").alias("c"), F.lit(0).alias("inner")))).alias("x"))
        .groupBy("x.c").agg(F.sum("x.inner").alias("l"), F.count(F.lit(1)).alias("d")))
    mm = m.cast("double")
    return per_comm.agg(F.coalesce(F.sum(F.col("l") / mm - F.pow(F.col("d") / (2 * mm), 2)), F.lit(0.0))
                        .alias("modularity"))


def greedy_communities(undirected: DataFrame) -> tuple[DataFrame, dict]:
    """Agglomerative modularity maximization, many merges per round.

    Every community picks the neighbour with the largest merge gain
    ``e_ij / m - D_i D_j / (2 m^2)`` (compared exactly as ``2 m e_ij - D_i D_j``,
    ties by the smaller id).  The pointers form trees plus mutual pairs; a round
    merges each tree into its root.  If that lowers modularity the round merges
    only the mutual pairs, whose gains add up exactly.  It stops when no merge has a
    positive gain.  This follows the same objective as merging one best pair at a
    time but may end in a different partition.

    After each round the graph is contracted: linked communities take the place of linked codes, so
    later rounds read fewer and fewer rows.

    Returns ``(membership, info)`` with ``membership(code, community)`` and ``info`` holding
    ``modularity``, ``rounds``, ``converged`` and ``links``, the rows each round started from.
    """
    edges = cut_lineage(undirected)
    m = edges.count()
    ends = edges.select(F.explode(F.array("a", "b")).alias("c"))
    membership = cut_lineage(ends.distinct().select(F.col("c").alias("code"), F.col("c").alias("community")))
    if m == 0:
        return membership, {"modularity": 0.0, "rounds": 0, "converged": True, "links": []}
    nowhere = membership.select(F.col("code").alias("c"), F.col("code").alias("p")).limit(0)
    links, totals = _contracted(
        edges.select(F.col("a").alias("i"), F.col("b").alias("j"), F.lit(1).cast("bigint").alias("e")),
        ends.groupBy("c").agg(F.lit(0).cast("bigint").alias("inner"), F.count(F.lit(1)).alias("d")), nowhere)
    q, sizes = _contracted_modularity(totals, m), []
    while True:  # every round merges at least the pair with the largest gain
        sizes.append(links.count())
        best = _best_neighbours(links, totals, m)
        if best.isEmpty():
            break
        moves = _tree_moves(best)
        merged = _contracted(links, totals, moves)
        q_new = _contracted_modularity(merged[1], m)
        if q_new <= q + 1e-12:
            moves = _mutual_moves(best)
            merged = _contracted(links, totals, moves)
            q_new = _contracted_modularity(merged[1], m)
        (links, totals), q = merged, q_new
        membership = _relabel(membership, moves)
    return membership, {"modularity": float(q), "rounds": len(sizes), "converged": True, "links": sizes}


def _contracted(links: DataFrame, totals: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph after every community ``c`` of ``moves`` became part of ``p``.

    ``links(i, j, e)`` counts the edges between two communities, ``totals(c, inner, d)`` the edges
    inside one and the degrees of its codes.
    """
    to_i, to_j = (moves.select(F.col("c").alias(end), F.col("p").alias(f"p{end}")) for end in ("i", "j"))
    i, j = F.coalesce("pi", "i"), F.coalesce("pj", "j")
    moved = cut_lineage(links.join(to_i, "i", "left").join(to_j, "j", "left")
                        .groupBy(F.least(i, j).alias("i"), F.greatest(i, j).alias("j")).agg(F.sum("e").alias("e")))
    inside = moved.where("i = j").select(F.col("i").alias("c"), F.col("e").alias("inner"), F.lit(0).cast("bigint").alias("d"))
    joined = totals.join(moves, "c", "left").select(F.coalesce("p", "c").alias("c"), "inner", "d")
    return moved.where("i != j"), cut_lineage(joined.unionByName(inside).groupBy("c").agg(F.sum("inner").alias("inner"), F.sum("d").alias("d")))


def _contracted_modularity(totals: DataFrame, m: int) -> float:
    return totals.agg(F.sum(F.col("inner") / m - F.pow(F.col("d") / (2 * m), 2))).first()[0]


def _best_neighbours(links: DataFrame, totals: DataFrame, m: int) -> DataFrame:
    """``(c, best)`` for every community with a positive-gain merge."""
    di, dj = (totals.select(F.col("c").alias(end), F.col("d").alias(f"d{end}")) for end in ("i", "j"))
    scored = (links.join(di, "i").join(dj, "j")
              .select("i", "j", (F.lit(2 * m) * F.col("e") - F.col("di") * F.col("dj")).alias("g")).where("g > 0"))
    both = scored.select(F.col("i").alias("c"), F.col("j").alias("n"), "g").unionByName(
        scored.select(F.col("j").alias("c"), F.col("i").alias("n"), "g"))
    return cut_lineage(both.groupBy("c").agg(F.min_by("n", F.struct((-F.col("g")).alias("ng"), F.col("n"))).alias("best")))


def _pointers(best: DataFrame) -> DataFrame:
    """``(c, b, bb)``: each community, its best neighbour and that neighbour's best."""
    onward = best.select(F.col("c").alias("b"), F.col("best").alias("bb"))
    return best.select("c", F.col("best").alias("b")).join(onward, "b", "left")


def _tree_moves(best: DataFrame) -> DataFrame:
    """Moves ``(c, p)`` along best-neighbour pointers to tree roots; a mutual pair's root is its smaller id."""
    ptr = cut_lineage(_pointers(best).select(
        "c", F.when((F.col("bb") == F.col("c")) & (F.col("c") < F.col("b")), F.col("c"))
        .otherwise(F.col("b")).alias("p")))
    while True:
        hop = (ptr.alias("x").join(ptr.alias("y"), F.col("x.p") == F.col("y.c"), "left")
               .select(F.col("x.c").alias("c"), F.coalesce(F.col("y.p"), F.col("x.p")).alias("p"),
                       (F.col("y.p").isNotNull() & (F.col("y.p") != F.col("x.p"))).alias("moved")))
        hop = cut_lineage(hop)
        ptr = hop.select("c", "p")
        if hop.filter("moved").isEmpty():
            break
    return ptr


def _mutual_moves(best: DataFrame) -> DataFrame:
    """Moves ``(c, p)`` of the pairs that chose each other, into the smaller id."""
    return (_pointers(best).filter(F.col("bb") == F.col("c"))
            .select("c", F.least("c", "b").alias("p")))


def _relabel(membership: DataFrame, ptr: DataFrame) -> DataFrame:
    out = (membership.join(ptr.withColumnRenamed("c", "community"), "community", "left")
           .select("code", F.coalesce("p", "community").alias("community")))
    return cut_lineage(out)


# ---------------------------------------------------------------- attributes and outcomes

def attributed_pairs(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """One row per linked pair of codes, with the relation of its last edge and both descriptions."""
    pairs = (edges.filter(F.col("source") != F.col("target"))
             .groupBy(F.least("source", "target").alias("code_a"), F.greatest("source", "target").alias("code_b"))
             .agg(F.max_by(F.struct("rel_type", "evidence"), "fila").alias("edge")))
    for end in ("a", "b"):
        names = vertices.select(F.col("code").alias(f"code_{end}"), F.col("descripcion").alias(f"descripcion_{end}"))
        pairs = pairs.join(names, f"code_{end}", "left")
    return pairs.select("code_a", "code_b", "edge.rel_type", "edge.evidence", "descripcion_a", "descripcion_b")


def centrality_and_deaths(root_codes: DataFrame, degree: DataFrame, between: DataFrame, deaths: DataFrame) -> DataFrame:
    """Centrality and deaths of every root code, with the rank correlation of both (Spearman's rho).

    ``deaths`` are fact rows; a subtype counts for its root.  Windows span all rows, one per root code.
    """
    per_root = (deaths.groupBy(F.substring_index("cie10_code", ".", 1).alias("code")).agg(F.sum("valor").alias("defunciones")))
    rows = (root_codes.select(F.col("root").alias("code")).join(degree.select("code", "degree"), "code", "left")
            .join(between.select("code", "betweenness"), "code", "left").join(per_root, "code", "left")
            .select("code", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"),
                    F.coalesce("defunciones", F.lit(0)).cast("bigint").alias("defunciones")))

    def mean_rank(name: str):
        ties = F.count(F.lit(1)).over(Window.partitionBy(name))
        return F.rank().over(Window.orderBy(F.col(name).desc())) + (ties - 1) / 2.0
    ranked = rows.withColumn("rank_degree", mean_rank("degree")).withColumn("rank_deaths", mean_rank("defunciones"))
    everything = Window.partitionBy()
    spread = F.stddev_pop("rank_degree").over(everything) * F.stddev_pop("rank_deaths").over(everything)
    rho = F.try_divide(F.covar_pop("rank_degree", "rank_deaths").over(everything), spread)  # null if a rank never varies
    return ranked.withColumn("rho", rho).orderBy(F.col("degree").desc(), F.col("betweenness").desc(), "code")
